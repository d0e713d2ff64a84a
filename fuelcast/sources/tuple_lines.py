r"""Read records that were saved as printed tuples, such as ``(u'7', u"caf\xe9's oil", None, u'b', u'12')``.

A value is ``None`` or text in quotes, with or without ``u`` before it. Lines are only
matched against patterns and never evaluated, so an expression in place of a value
makes the line unreadable.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE = r"""(?:None|u?'(?:[^'\\]|\\.)*'|u?"(?:[^"\\]|\\.)*")"""
TUPLE = re.compile(rf"\s*\(\s*{VALUE}(?:\s*,\s*{VALUE})*\s*\)\s*", re.DOTALL)
# Escapes, a pair of surrogates first; any other backslash stands for itself.
ESCAPE = re.compile(r"""\\(?:u([dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})
                        |x([0-9a-fA-F]{2})|u([0-9a-fA-F]{4})|U([0-9a-fA-F]{8})|(.))""", re.DOTALL | re.VERBOSE)
NAMED = {"\\": "\\", "'": "'", '"': '"', "n": "\n", "r": "\r", "t": "\t"}


def unescape(text: str) -> str:
    """The text with its escapes replaced; one that names no character stays as written."""

    def character(m: re.Match) -> str:
        high, low, *codes, other = m.groups()
        if high:
            return bytes.fromhex(high + low).decode("utf-16-be")
        if other:
            return NAMED.get(other, m[0])
        code = int(next(c for c in codes if c), 16)
        return m[0] if code > 0x10FFFF or 0xD800 <= code < 0xE000 else chr(code)

    return ESCAPE.sub(character, text)


def read_tuple(line: str) -> list[str | None] | None:
    """The values of a printed tuple, or None if the line isn't one."""
    if not TUPLE.fullmatch(line):
        return None
    values = re.findall(VALUE, line[line.index("(") + 1:], re.DOTALL)
    return [None if v == "None" else unescape(v.removeprefix("u")[1:-1]) for v in values]


def tuple_values(lines: pd.Series) -> pd.Series:
    return lines.map(read_tuple, na_action="ignore")


def whole_number(text):
    """The text as a number if it is nothing but an optional sign and digits, else null."""
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))


def parse_headline_lines(lines: DataFrame) -> DataFrame:
    """Add id, title, url, category, ts_ms and ``reason`` to lines of saved headlines.

    ``reason`` is null for a good line, else 'empty', 'no_tuple', 'value_count' or
    'bad_number' (an id that is no whole number, or a time that is neither one nor null).
    """
    read = F.pandas_udf(tuple_values, "array<string>")
    values = lines.withColumn("_v", read(F.col("line")))

    def value(i: int):
        return F.get("_v", i)

    out = values.select(
        *lines.columns, "_v", whole_number(value(0)).alias("id"), value(1).alias("title"), value(2).alias("url"),
        value(3).alias("category"), whole_number(value(4)).alias("ts_ms"))
    reason = (
        F.when(F.coalesce(F.trim("line"), F.lit("")) == "", F.lit("empty"))
        .when(F.col("_v").isNull(), F.lit("no_tuple"))
        .when(F.size("_v") != 5, F.lit("value_count"))
        .when(F.col("id").isNull() | (F.col("ts_ms").isNull() & value(4).isNotNull()), F.lit("bad_number")))
    return out.withColumn("reason", reason).drop("_v")
