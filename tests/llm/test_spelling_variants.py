"""Spelling variants equal those found by looking up every possible edit of every word."""

import random

import numpy as np

from fuelcast.llm import letter_tree, spelling_variants
from tests.llm import plain


def made_up_words() -> list[str]:
    """Few letters, so that many words are near each other or made of the same letters; some chains of rarer forms."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(1500)]
    out = [x for x in words for _ in range(int(5 * rng.paretovariate(0.6)) % 900)]
    for k, n in enumerate((5, 25, 125, 625, 3125)):
        out += ["q" * (8 + k)] * n
    return out + ["z" * 400] * 6 + ["z" * 401] * 5 + ["short"] * 50


def results(frame):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in frame.collect()}


def test_variants_equal_all_edits(spark, monkeypatch):
    words = made_up_words()
    random.Random(3).shuffle(words)
    texts = [" ".join(words[i:i + 300]) for i in range(0, len(words), 300)]
    texts[0] = texts[0].upper().replace("É", "é").replace(" ", "1")
    odd = [None, "", "12 ,.", "ÜnïcodeĀÜnïcode 東京", "×÷×÷×÷ " * 5]
    docs = spark.createDataFrame([(t, "taken name") for t in texts + odd], "text string, word string").repartition(4)
    want = plain.spelling_variants([x for t in texts + odd for x in plain.letter_words(t)])
    assert sum(form is not None for form, *_ in want.values()) > 100 and want["q" * 8][1] == "q" * 12
    assert results(spelling_variants.spelling_variants(docs)) == want
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", 40)
    assert results(spelling_variants.spelling_variants(docs)) == want
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_tree_finds_every_near_vector():
    rng = np.random.default_rng(1)
    vectors = rng.poisson(0.7, (600, letter_tree.BINS)).astype(np.uint8)
    vectors[:50] = vectors[0]
    asked = np.clip(vectors[::3].astype(int) + rng.integers(-1, 2, (200, letter_tree.BINS)) * (rng.random((200, 32)) < 0.05), 0, 9)
    tree = letter_tree.LetterTree(vectors, 10)
    found = set(zip(*(x.tolist() for x in tree.leaves_near(asked.astype(np.uint8), 2)), strict=True))
    at = {int(i): leaf for leaf, own in enumerate(tree.leaves) for i in own}
    near = np.argwhere(np.abs(asked[:, None] - vectors[None].astype(int)).sum(axis=2) <= 2)
    assert len(near) > 200 and {(int(q), at[int(p)]) for q, p in near} <= found
    assert len(found) < 0.5 * len(asked) * len(tree.leaves)
