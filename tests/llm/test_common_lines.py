"""Common lines are found and dropped exactly as by comparing all lines; the index holds each key in its own slot."""

import random

import numpy as np

from fuelcast.llm import common_lines, perfect_hash
from tests.llm import plain

SCHEMA = "text string, doc_id bigint, N_Lines string"


def made_up_texts() -> list[str | None]:
    """Lines drawn from a small stock, in other cases and with white space around them, and odd texts."""
    rng = random.Random(4)
    stock = [f"line {k} é" for k in range(60)] + ["", "x", " ", "東京"]
    odd = [None, "", "\n", "\n\n \n", "Line 1 é", " line 1 É", "line 1 é\n" * 300, "x\r\ny\r\n", "long " * 100_000 + "\nX"]
    texts = []
    for _ in range(400):
        own = [rng.choice(stock[:rng.randint(1, len(stock))]) for _ in range(rng.randint(1, 9))]
        texts.append("\n".join(rng.choice(["", " ", "\t", "\v"]) + rng.choice([str.upper, str])(x) + rng.choice(["", " \r"])
                               for x in own))
    return odd + texts + texts[:20]


def test_lines_equal_the_direct_version(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, i, "taken name") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    for min_docs, min_chars in ((10, 1), (30, 8), (2, 1)):
        want = plain.without_common_lines(texts, min_docs, min_chars)
        assert sum(dropped for _, _, dropped in want) > 100
        out = common_lines.drop_common_lines(docs, min_docs, min_chars)
        assert out.columns == ["text", "doc_id", "n_lines", "n_dropped"]
        assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()} == dict(enumerate(want))
    # An index used in several parts drops the same lines.
    monkeypatch.setattr(common_lines, "INDEX_LINES", 20)
    monkeypatch.setattr(common_lines, "SHARD_LINES", 6)
    parts = common_lines.drop_common_lines(docs, 2).collect()
    want = plain.without_common_lines(texts, 2)
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in parts} == dict(enumerate(want))
    assert common_lines.drop_common_lines(docs.limit(0)).count() == 0


def test_each_key_has_its_own_slot():
    rng = np.random.default_rng(5)
    low, high = (rng.integers(0, 2**64, 20_000, np.uint64) for _ in range(2))
    low[:500] = low[500:1000]  # keys that share their first hash
    _, bits, slots = perfect_hash.build(low[:5000], high[:5000])
    assert sorted(slots) == list(range(5000)) and bits.sum() == 5000
    counts = rng.integers(1, 100, len(low))
    shard = perfect_hash.shard_of(low, 7)
    held = np.arange(len(low)) < 15_000
    made = [(s, perfect_hash.make_shard(low[held & (shard == s)], high[held & (shard == s)], counts[held & (shard == s)]))
            for s in (5, 0, 1, 2, 6)]
    got = perfect_hash.Index(made, 7).count(low, high)
    assert (got == np.where(held & ~np.isin(shard, [3, 4]), counts, 0)).all()
    assert (perfect_hash.Index([], 3).count(low, high) == 0).all()
