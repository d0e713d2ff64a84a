"""Marked spans of texts: how rules report them, and how a block's spans become columns."""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Callable

import pyarrow as pa

from fuelcast.llm import words as w

# One span: kind, first byte and byte after the last, counted from the text's start.
Span = tuple[str, int, int]


def without_overlaps(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans, longest first, that touch neither ``taken`` nor a span kept before."""
    kept: list[Span] = []
    # Ranges in use, joined where they overlap, so that only the neighbours of a span can touch it.
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(taken, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for span in sorted(spans, key=lambda s: (s[1] - s[2], s[1])):
        at = bisect.bisect_left(starts, span[2])
        if at == 0 or ends[at - 1] <= span[1]:
            kept.append(span)
            starts.insert(at, span[1])
            ends.insert(at, span[2])
    return kept


def span_columns(block: w.Block, base: list[list[Span]], added: list[list[Span]], kinds: tuple[str, ...],
                 order: Callable[[Span], tuple]) -> dict:
    """Counts of base spans per kind, their digest, and all spans as text, with ends in code points."""
    columns: dict = {f"n_{k}": [0] * block.rows for k in kinds} | {"base_sha256": [], "spans": []}
    none = hashlib.sha256(b"").hexdigest()
    for row in range(block.rows):
        if not base[row] and not added[row]:
            columns["base_sha256"].append(none)
            columns["spans"].append("")
            continue
        before = w.code_points(block.data[block.offsets[row]:block.offsets[row + 1]])
        joined = []
        for spans in (base[row], [*base[row], *added[row]]):
            joined.append(",".join(f"{k}:{before[a]}:{before[b]}" for k, a, b in sorted(spans, key=order)))
        columns["base_sha256"].append(hashlib.sha256(joined[0].encode()).hexdigest())
        columns["spans"].append(joined[1])
        for kind, _, _ in base[row]:
            columns[f"n_{kind}"][row] += 1
    return columns


def span_fields(kinds: tuple[str, ...]) -> tuple[str, pa.Schema]:
    """The Spark type and Arrow schema of ``span_columns``."""
    names = [(f"n_{k}", "bigint", pa.int64()) for k in kinds] + [
        ("base_sha256", "string", pa.string()), ("spans", "string", pa.string())]
    return (f"struct<{','.join(f'{n}:{t}' for n, t, _ in names)}>", pa.schema([(n, t) for n, _, t in names]))


def replaced(text: bytes, spans: list[Span], mark: Callable[[str], bytes]) -> bytes:
    """``text`` with each span replaced by its kind's mark; where spans overlap, the first one stands for both."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], mark(kind)]
        at = max(at, end)
    return b"".join([*parts, text[at:]])
