"""Parsers for raw lines and topic messages.

Every parser is a column expression: bad input becomes a flag or a default value in
the row, never an exception that fails the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from floe.functions.text import java_split

# An optional sign and ASCII digits, anchored at the true end of the text.
SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
# An optional minus sign and ASCII digits.
MINUS_DIGITS = "^-?[0-9]+\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_key_millis(line, bad_ms: int = -1) -> Column:
    """``key,millis`` to ``struct<key string, ms bigint>``.

    Field 1 is the key exactly as written (digits stay text); field 2 must be an
    optional sign and digits within 64-bit range, else ``bad_ms``.  Fields after the
    second are ignored.  A line of only commas yields no field and gives key ``''``.
    """
    fields = java_split(_col(line), ",")
    raw_ms = F.get(fields, 1)
    ms = F.when(raw_ms.rlike(SIGNED_DIGITS), raw_ms.try_cast("bigint"))
    return F.struct(
        F.coalesce(F.get(fields, 0), F.lit("")).alias("key"),
        F.coalesce(ms, F.lit(bad_ms).cast("bigint")).alias("ms"),
    )


def utf8_text(binary) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def _json_object(text: Column) -> tuple[Column, Column]:
    """(variant, is_object) for a text that must be exactly one JSON object."""
    # The parser ignores what follows the first value; inside brackets it cannot.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    v = F.try_variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & alone, F.lit(False))
    return v, is_obj


def _member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


# What stands before a number outside of strings, and the number.  Each match begins where the last one ended.
NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _number_text(text: Column, name: str) -> Column:
    """The numeric member ``name`` of a JSON object as it is written, with its zeros and exponent."""
    quoted = F.regexp_replace(text, NUMBER, '$1"$2"')
    return F.try_variant_get(F.try_parse_json(quoted), f"$.{name}", "string")


def _is_number(kind: Column) -> Column:
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def decode_time_message(value) -> Column:
    """A ``{"id": ..., "time": ...}`` message to ``struct<id string, time bigint, bad boolean>``.

    A null or empty value gives ``(null, 0, false)``.  Otherwise the text must be one
    JSON object.  ``id`` is the member as text (a number as its JSON text).  ``time``
    must be a number (truncated toward zero, within 64 bits) or a string of an
    optional sign and digits; anything else, missing or null included, makes the
    record bad, and bad records carry null id and time.
    """
    b = _col(value)
    text = utf8_text(b)
    v, is_obj = _json_object(text)
    t_type = _member_type(v, "time")
    t_str = F.try_variant_get(v, "$.time", "string")
    id_ = F.when(_is_number(_member_type(v, "id")), _number_text(text, "id")).otherwise(F.try_variant_get(v, "$.id", "string"))
    time = (F.when(_is_number(t_type), F.try_variant_get(v, "$.time", "bigint"))
            .when((t_type == "STRING") & t_str.rlike(SIGNED_DIGITS), t_str.try_cast("bigint")))
    empty = b.isNull() | (F.length(b) == 0)
    bad = ~empty & (~is_obj | time.isNull())
    return (F.when(empty, F.struct(F.lit(None).cast("string").alias("id"), F.lit(0).cast("bigint").alias("time"),
                                   F.lit(False).alias("bad")))
            .when(bad, F.struct(F.lit(None).cast("string").alias("id"), F.lit(None).cast("bigint").alias("time"),
                                F.lit(True).alias("bad")))
            .otherwise(F.struct(id_.alias("id"), time.alias("time"),
                                F.lit(False).alias("bad"))))


def decode_user_profile(value) -> Column:
    """A ``{"name", "age", "address"}`` message to ``struct<name, age int, address, bad>``.

    The value must be one JSON object (empty and null values are bad).  Members match
    by exact name; ``name`` and ``address`` must be JSON strings and ``age`` a JSON
    integer within int range, else null.  Bad records carry nulls.
    """
    text = utf8_text(_col(value))
    v, is_obj = _json_object(text)

    def string_member(name):
        return F.when(_member_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))

    age_type = _member_type(v, "age")
    age = F.when(age_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$.age", "int"))
    return F.when(is_obj, F.struct(string_member("name").alias("name"), age.alias("age"),
                                   string_member("address").alias("address"), F.lit(False).alias("bad"))) \
        .otherwise(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("age"),
                            F.lit(None).cast("string").alias("address"), F.lit(True).alias("bad")))


def parse_csv_line(line, n_fields: int = 3) -> Column:
    """One CSV line to ``struct<ok boolean, id int, name string, address string>``.

    The line splits on every comma (quotes have no meaning, trailing empty fields
    count).  It fits when it has exactly ``n_fields`` fields and the first is an
    optional minus and digits within int range; fields are kept as written.
    """
    fields = F.split(_col(line), ",", -1)
    first = F.get(fields, 0)
    id_ = F.when(first.rlike(MINUS_DIGITS), first.try_cast("int"))
    ok = (F.size(fields) == n_fields) & id_.isNotNull()
    return F.when(ok, F.struct(F.lit(True).alias("ok"), id_.alias("id"), F.get(fields, 1).alias("name"),
                               F.get(fields, 2).alias("address"))) \
        .otherwise(F.struct(F.lit(False).alias("ok"), F.lit(None).cast("int").alias("id"),
                            F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("address")))
