"""Column expressions over text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` behind as many underscores as set them all apart from the columns of ``df``."""
    taken, mark = {c.lower() for c in df.columns}, "_"
    while taken & {mark + name for name in names}:
        mark += "_"
    return [mark + name for name in names]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def blank_separated_words(text: Column) -> Column:
    """The words between runs of :data:`BLANKS`; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def alphanumeric_words(text: Column) -> Column:
    """Runs of 0-9, a-z and characters beyond ASCII, after lower-casing A-Z."""
    return F.array_remove(
        F.split(lower_ascii(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), ""
    )
