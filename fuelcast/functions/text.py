"""Text expressions: ASCII folding, URL repair, keyword tokens, stem counts."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

NON_ASCII = "[^\\x00-\\x7F]"


def strip_non_ascii(text: Column) -> Column:
    """Delete every character above code point 127 (no normalisation)."""
    return F.regexp_replace(text, NON_ASCII, "")


def _nfkd_ascii(value):
    if value is None:
        return None
    if value.isascii():
        return value
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def nfkd_ascii(texts: pd.Series) -> pd.Series:
    """NFKD-decompose, then drop non-ASCII: 'é' -> 'e', 'ﬁ' -> 'fi', full-width -> ASCII.

    Spark has no Unicode normalisation function, so this one step runs in an
    Arrow-batched Python worker; pure-ASCII values pass through untouched.
    """
    return texts.map(_nfkd_ascii, na_action="ignore")


def clean_url(url: Column) -> Column:
    """Drop non-ASCII characters, then everything before the first 'http'.

    A URL without 'http' becomes null; null stays null.
    """
    ascii_url = strip_non_ascii(url)
    pos = F.instr(ascii_url, "http")
    return F.when(pos > 0, F.substring(ascii_url, pos, F.lit(1 << 30)))


def any_token_in(text: Column, words: list[str]) -> Column:
    """True if any single-space-separated token of ``text`` equals one of ``words``.

    Matching is exact and case-sensitive; doubled spaces give empty tokens.
    Null text gives false.
    """
    tokens = F.split(text, " ", -1)
    return F.coalesce(F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in words])), F.lit(False))


def count_occurrences(text: Column, stem: str) -> Column:
    """Non-overlapping left-to-right occurrences of the literal ``stem`` in ``text``."""
    return F.regexp_count(text, F.lit(re.escape(stem))).cast("bigint")


def ascii_lower_bytes(content: Column) -> Column:
    """Binary page content with every byte above 127 deleted, as lower-case text.

    Latin-1 maps each byte to the code point of the same value, so deleting
    code points above 127 deletes exactly those bytes.
    """
    return F.lower(strip_non_ascii(F.decode(content, "ISO-8859-1")))


def stem_score(text: Column, positive: list[str], negative: list[str]) -> Column:
    """Sum of positive stem counts minus negative stem counts; null text gives null."""
    total = F.lit(0).cast("bigint")
    for stem in positive:
        total = total + count_occurrences(text, stem)
    for stem in negative:
        total = total - count_occurrences(text, stem)
    return F.when(text.isNotNull(), total)
