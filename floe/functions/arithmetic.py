"""Integer arithmetic with Java's sign rules.

Spark's ``%`` already takes the sign of the dividend and ``div`` truncates toward
zero, as Java does; the product is widened to 64 bits before multiplying so that it
cannot wrap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def square64(x) -> Column:
    x = _col(x).cast("bigint")
    return x * x


def java_rem(x, d: int) -> Column:
    """Remainder with the sign of ``x`` (-9 rem 7 is -2)."""
    return _col(x) % F.lit(d)


def java_quot(x, d) -> Column:
    """Quotient truncated toward zero (-9 quot 7 is -1), as a 64-bit integer."""
    return F.call_function("div", _col(x), d if isinstance(d, Column) else F.lit(d))


def floor_div(x, d: int) -> Column:
    """Quotient rounded toward negative infinity, exact for 64-bit integers."""
    x = _col(x)
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def floor_to(x, d: int) -> Column:
    """``x`` rounded down to a multiple of ``d`` (the start of its tumbling bucket)."""
    x = _col(x)
    return x - F.pmod(x, F.lit(d))


def ratio(x, d: int) -> Column:
    """Floating quotient."""
    return _col(x).cast("double") / F.lit(float(d))


def truncated_mean(total, count) -> Column:
    """Integer mean truncated toward zero, then made a double (1 and 2 give 1.0)."""
    return java_quot(_col(total).cast("bigint"), _col(count).cast("bigint")).cast("double")


def doubled_digits(x) -> Column:
    """The decimal text of ``x`` written twice (1 gives ``11``, -3 gives ``-3-3``)."""
    s = _col(x).cast("string")
    return F.concat(s, s)
