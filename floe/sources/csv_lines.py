"""CSV input with a declared schema, skipping headers and quarantining lines that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.functions.parsing import parse_csv_line


def parse_csv_lines(lines: DataFrame, file_col: str = "file", line_no_col: str = "line_no",
                    value_col: str = "value") -> DataFrame:
    """Lines of CSV files to ``file, line_no, ok, id, name, address``.

    Line 1 of each file is its header and is skipped; blank lines are ignored.
    Lines that do not fit the schema keep ``ok = false`` and null fields.
    """
    body = lines.where((F.col(line_no_col) != 1) & (F.col(value_col) != ""))
    p = parse_csv_line(value_col)
    return body.select(file_col, line_no_col, p["ok"].alias("ok"), p["id"].alias("id"),
                       p["name"].alias("name"), p["address"].alias("address"))


def unfit_csv_lines(lines: DataFrame) -> DataFrame:
    """The lines that ``parse_csv_lines`` cannot read, as they are: ``file, line_no, value``."""
    body = lines.where("line_no != 1 AND value != ''")
    return body.where(~parse_csv_line("value")["ok"]).select("file", "line_no", "value")


def split_quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that fit, quarantined rows)."""
    return parsed.where("ok"), parsed.where("NOT ok")


def read_csv_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """CSV files on storage, by the rules of ``parse_csv_line``: (``file, id, name, address``; ``file, value`` of lines that do not fit).

    Each file's first line is its header.  The reader takes whole lines, since no line holds
    the separator that it is given, so quotes have no meaning and a carriage return is part
    of the last field.
    """
    lines = (spark.read.schema("value string").option("header", True).option("sep", "\uffff").option("quote", "").option("escape", "")
             .option("lineSep", "\n").csv(path).select(F.col("_metadata.file_name").alias("file"), "value"))
    p = parse_csv_line("value")
    return (lines.where(p["ok"]).select("file", p["id"].alias("id"), p["name"].alias("name"), p["address"].alias("address")),
            lines.where(~p["ok"]))
