"""Slow, direct versions of the corpus operators that the tests compare with."""

from __future__ import annotations

import hashlib
import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingle_set(text: str | None, length: int) -> frozenset:
    words = WORD.findall(lower_ascii(text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1)))


def near_duplicate_groups(docs: list[tuple[int, str | None]], length: int, percent: int) -> dict[int, int]:
    """Smallest id reachable from each id by links of similar sets, comparing every pair that shares a shingle."""
    sets = {i: shingle_set(t, length) for i, t in docs}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    holders: dict[tuple, list[int]] = {}
    for i, own in sorted(sets.items()):
        common: dict[int, int] = {}
        for shingle in own:
            for other in holders.setdefault(shingle, []):
                common[other] = common.get(other, 0) + 1
            holders[shingle].append(i)
        for other, n in common.items():
            if 100 * n >= percent * (len(own) + len(sets[other]) - n):
                a, b = sorted((find(i), find(other)))
                root[b] = a
    return {i: find(i) for i in sets}


def without_repeats(docs: list[tuple[int, str | None]], window: int = 20) -> dict[int, tuple[int, int, str]]:
    """Per id: words, words removed, and the kept words joined by a space."""
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        words = WORD.findall(text or "")
        removed = [False] * len(words)
        for at in range(len(words) - window + 1):
            own = tuple(words[at:at + window])
            if own in seen:
                removed[at:at + window] = [True] * window
            seen.add(own)
        out[i] = (len(words), sum(removed), " ".join(x for x, r in zip(words, removed, strict=True) if not r))
    return out


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(number)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PERSONAL = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
)
SECRET = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
)


def rule_spans(text: str | None, rules: tuple) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, pattern, good in rules
            for m in re.finditer(pattern, text or "", re.ASCII) if good(m)]


def digest(spans: list[tuple[str, int, int]]) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def line_counts(text: str | None) -> dict[str, int]:
    """Words, their characters, symbols, repeated lines, and words in 5-word windows found twice."""
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def without_common_lines(texts: list[str | None], min_docs: int, min_chars: int = 1) -> list[tuple[str, int, int]]:
    """Per text: the lines that fewer than ``min_docs`` texts hold, joined, and the numbers of lines and of dropped ones."""
    lines = [(t or "").split("\n") for t in texts]
    keys = [[lower_ascii(x.strip(" \t\n\v\f\r")) for x in own] for own in lines]
    held: dict[str, int] = {}
    for own in keys:
        for key in {k for k in own if len(k) >= min_chars}:
            held[key] = held.get(key, 0) + 1
    out = []
    for own, key in zip(lines, keys, strict=True):
        kept = [x for x, k in zip(own, key, strict=True) if held.get(k, 0) < min_docs]
        out.append(("\n".join(kept), len(own), len(own) - len(kept)))
    return out


def prefix_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every sequence of first turns with its figures, the root's parent as -1, built conversation by conversation."""
    members: dict[tuple, list[int]] = {}
    ending: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
        ending.setdefault(tuple(turns), []).append(c)
    total = {n: [0, 0, 0] for n in members}  # children, leaves, bytes saved
    for n in sorted(members, key=len, reverse=True):
        own = total[n]
        own[1] += not own[0]
        if n:
            own[2] += (len(members[n]) - 1) * len(n[-1][1].encode())
            above = total[n[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + own[1], above[2] + own[2]
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), *total[n],
                   hashlib.sha256(",".join(map(str, ending.get(n, []))).encode()).hexdigest()) for n, m in members.items())


def letter_words(text: str | None) -> list[str]:
    return [lower_ascii(x) for x in re.findall("[A-Za-zÀ-ÿ]+", text or "")]


def edits(word: str, letters: str) -> set[str]:
    """Every text one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def spelling_variants(words: list[str], min_chars: int = 6, min_count: int = 5, times: int = 5) -> dict[str, tuple]:
    """word -> (form, root, n, n_near, form_n), by looking up every possible edit."""
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    counts = {x: n for x, n in counts.items() if n >= min_count and len(x) >= min_chars}
    letters = "".join(sorted(set("".join(counts))))
    near = {x: [y for y in edits(x, letters) if y in counts] for x in counts}
    best = {x: min(own, key=lambda y: (-counts[y], y)) for x, own in near.items() if own}
    forms = {x: y for x, y in best.items() if counts[y] >= times * counts[x]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {x: (forms.get(x), root(x), n, len(near[x]), counts.get(forms.get(x, ""))) for x, n in counts.items()}


def prose(seed: int, words: int) -> str:
    """Invented words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeiklmnorstu", k=rng.randint(2, 9))) for _ in range(words))
