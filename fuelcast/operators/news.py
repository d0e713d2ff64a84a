"""News-feed operators: keyword filtering, latest versions, fetch attachment, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.text import any_token_in, ascii_lower_bytes, clean_url, nfkd_ascii, stem_score

# Fuel terms a headline token must equal exactly (case-sensitive; the two-word
# term can never equal a single token, which is kept as the project defines it).
FUEL_WORDS = ["gas", "gasoline", "oil", "petroleum", "fuel", "the pump", "diesel", "crude", "petrol"]

# Sentiment stems counted as substrings of the lower-cased ASCII page text.
POSITIVE_STEMS = ["happy", "glad", "good", "slip", "save", "low", "downturn", "slid", "decreas"]
NEGATIVE_STEMS = ["sad", "upset", "bad", "mad", "spike", "increase", "rise", "rose", "risen", "high", "soar"]


def keyword_filter(df: DataFrame, title_col: str = "title", words: list[str] = FUEL_WORDS) -> DataFrame:
    """Keep rows whose NFKD-folded title has a token equal to one of ``words``.

    Output rows keep their original, unfolded values. Null titles are dropped.
    """
    folded = nfkd_ascii(F.col(title_col))
    return df.filter(F.col(title_col).isNotNull()).filter(any_token_in(folded, words))


def latest_by(df: DataFrame, key: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per ``key``: the ``cols`` of the row that is largest in ``order``.

    A partial/final aggregate, so a hot key is combined map-side before the shuffle.
    """
    pick = F.max_by(F.struct(*cols), F.struct(*order)).alias("_pick")
    return df.groupBy(*key).agg(pick).select(*key, *[F.col(f"_pick.{c}").alias(c) for c in cols])


def latest_fetch(fetches: DataFrame) -> DataFrame:
    """Each headline's latest fetch (largest fetched_at, then fetch_id): status and content."""
    return latest_by(fetches, ["headline_id"], ["fetched_at", "fetch_id"], ["fetch_id", "status", "content"])


def lexicon_scores(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``score``: positive minus negative stem counts of the page text (null content -> null).

    The cleaned text is projected once and every stem is counted from it, so
    the byte filtering and lower-casing run once per page, not once per stem.
    """
    with_text = df.withColumn("_text", ascii_lower_bytes(F.col(content_col)))
    return with_text.withColumn("score", stem_score(F.col("_text"), POSITIVE_STEMS, NEGATIVE_STEMS)).drop("_text")


def with_clean_url(df: DataFrame, url_col: str = "url", out: str = "clean_url") -> DataFrame:
    return df.withColumn(out, clean_url(F.col(url_col)))
