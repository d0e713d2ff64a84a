"""Secret scan: fixed rules plus character Markov models of random and ordinary strings.

The rules find assigned passwords and keys, access-key ids and long hexadecimal
strings. Two first-order Markov models, one of random strings and one of ordinary
identifiers, then judge every other long token: if the random model explains it
much better, it is marked too, whatever stands before it. Tokens without a letter
are left alone: long numbers are mostly account or phone numbers, not secrets.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import words as w
from fuelcast.llm.spans import Span, replaced, span_columns, span_fields, without_overlaps
from fuelcast.llm.tables import read_table, sample_texts

KINDS = ("assign", "access", "hex")
ASSIGN = rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
ACCESS = rb"AKIA[A-Z0-9]+"
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

TOKEN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_RANDOM = 16
EVIDENCE = 12.0  # log likelihood ratio from which a token counts as random
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 10_000_000


class RandomnessModel(NamedTuple):
    """Log likelihood ratio of each character after each other one; index 0 stands for a token's edge."""

    ratio: np.ndarray


def codes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[np.frombuffer(TOKEN, np.uint8)] = np.arange(1, len(TOKEN) + 1)
    return table


def train_randomness(samples: list[str], is_random: list[bool]) -> RandomnessModel:
    """Count character pairs of both kinds of sample; a sample may hold several strings, one a line.

    Pairs never seen count as if seen once in all; without random samples, every
    character is as likely as any other after any character.
    """
    size, table = len(TOKEN) + 1, codes()
    logs = []
    for wanted in (True, False):
        counts = np.zeros((size, size))
        for sample in (s for s, r in zip(samples, is_random, strict=True) if bool(r) == wanted):
            code = table[np.frombuffer(f"\n{sample}\n".encode(), np.uint8)]
            counts += np.bincount(code[:-1] * size + code[1:], minlength=size * size).reshape(size, size)
        counts[0, 0] = 0
        # A random string's next character doesn't depend on the last: pairs lean on single counts.
        single = counts.sum(axis=0) + 1
        smoothed = counts + 20 * single / single.sum()
        logs.append(np.log(smoothed / smoothed.sum(axis=1, keepdims=True)))
    return RandomnessModel((logs[0] - logs[1]).astype(np.float32))


def rule_spans(text: bytes, lowered: bytes) -> list[Span]:
    """Leftmost matches of each rule that don't overlap; matches that are too short are dropped."""
    spans = [("assign", m.start(), m.end()) for m in re.finditer(ASSIGN, lowered) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    return spans + [("access", m.start(), m.end()) for m in re.finditer(ACCESS, text) if m.end() - m.start() >= LEAST_ACCESS]


def find_secrets(model: RandomnessModel, block: w.Block) -> tuple[list[list[Span]], list[list[Span]]]:
    """Spans of the rules and spans that only the models find, per text."""
    lowered = w.Block(w.lower_ascii(block.data), block.offsets)
    base = [rule_spans(block.text(i), lowered.text(i)) for i in range(block.rows)]
    hexadecimal = np.zeros(256, bool)
    hexadecimal[np.frombuffer(b"0123456789abcdef", np.uint8)] = True
    found = w.runs(hexadecimal[block.data], block.offsets)
    for i in np.flatnonzero(found.end - found.start >= LEAST_HEX):
        row = found.row[i]
        base[row].append(("hex", int(found.start[i] - block.offsets[row]), int(found.end[i] - block.offsets[row])))

    added: list[list[Span]] = [[] for _ in range(block.rows)]
    code = codes()[block.data]
    tokens = w.runs(code > 0, block.offsets)
    letters = np.concatenate([[0], np.cumsum((code > 0) & (code <= 52))])
    long = np.flatnonzero((tokens.end - tokens.start >= LEAST_RANDOM) & (letters[tokens.end] > letters[tokens.start]))
    for start, end, row in zip(tokens.start[long], tokens.end[long], tokens.row[long], strict=True):
        chain = np.concatenate([[0], code[start:end], [0]])
        if model.ratio[chain[:-1], chain[1:]].sum() >= EVIDENCE:
            at = block.offsets[row]
            added[row].append(("random", int(start - at), int(end - at)))
    return base, [without_overlaps(a, b) if a else a for a, b in zip(added, base, strict=True)]


def secret_spans(model: RandomnessModel, text: str | Column) -> Column:
    """Per text: n_assign, n_access, n_hex, base_sha256 and spans; a null text has none."""
    order = {k: i for i, k in enumerate((*KINDS, "random"))}
    schema, fields = span_fields(KINDS)
    return w.text_function(schema, fields, lambda: lambda block: span_columns(
        block, *find_secrets(model, block), KINDS, lambda s: (s[1], order[s[0]])))(text)


def redacted(model: RandomnessModel, text: str | Column) -> Column:
    """Each text with its secrets replaced by marks such as ``[hex]``; a null text becomes empty."""
    def work(block: w.Block) -> dict:
        spans = zip(*find_secrets(model, block), strict=True)
        return {"text": [replaced(block.text(i), [*a, *b], lambda k: f"[{k}]".encode()).decode("utf-8", "replace")
                         for i, (a, b) in enumerate(spans)]}

    return w.text_function("struct<text:string>", pa.schema([("text", pa.string())]), lambda: work)(text)["text"]


def labelled_strings(docs: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> tuple[list[str], list[bool]]:
    """Random and ordinary strings from at most ``rows`` documents that assign a secret.

    What the rules find is random; the other words of the same texts are ordinary. Each
    sample holds one text's strings of a kind, one a line. Whole
    texts are read, of at most ``chars`` characters in all.
    """
    assigned = F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}")
    texts = sample_texts(docs, assigned, rows, chars)
    samples, is_random = [], []
    for text in (t.encode() for t in texts):
        low = text.lower()
        values = [text[m.start(1):m.end()] for m in re.finditer(ASSIGN, low) if m.end() - m.start(1) >= LEAST_RANDOM]
        values += [m[0] for m in re.finditer(ACCESS, text) if len(m[0]) >= LEAST_ACCESS]
        marked = set(values)
        plain = [x for x in re.findall(rb"[A-Za-z0-9+/_=-]+", text) if x not in marked and len(x) < LEAST_RANDOM]
        samples += [b"\n".join(x).decode() for x in (values, plain)]
        is_random += [True, False]
    return samples, is_random


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``; one row per row of the table."""
    docs = read_table(spark, data_dir, "documents")
    model = train_randomness(*labelled_strings(docs))
    return docs.select("doc_id", secret_spans(model, "text").alias("found")).select("doc_id", "found.*")


def redact_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced and ``n_chars`` counted anew; all rows stay, null texts too."""
    out = docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted(model, "text")))
    return out.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else out
