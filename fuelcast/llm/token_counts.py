"""Token counts of a unigram tokenizer without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. Going from left
to right, each position keeps only the best score that reaches it and the number of
pieces on that path. Between equal scores, the path whose last piece starts earlier
wins, as in the tokenizer itself. Characters outside the vocabulary count one piece
per UTF-8 byte if the vocabulary has byte pieces, else one piece per run.

Line ends and other white space count as the tokenizer counts them.
"""

from __future__ import annotations

import math
import os
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession

from fuelcast.llm import words as w
from fuelcast.llm.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
KNOWN_SECTIONS = 2_000_000  # distinct ones whose counts a task keeps before it starts anew


class Vocabulary(NamedTuple):
    """Pieces with their scores, the score of an unknown character, and whether bytes are pieces."""

    scores: dict[str, float]
    unknown: float
    has_bytes: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model file on the driver's disk.

    The model has to keep texts as they are (no normalisation, spaces kept, one put
    in front), and no piece may hold a space after another character.
    """
    return vocabulary_of(sentencepiece.SentencePieceProcessor(model_file=path))


def vocabulary_of(model: sentencepiece.SentencePieceProcessor) -> Vocabulary:
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if joined := [p for p in map(model.id_to_piece, plain) if SPACE in p.lstrip(SPACE)]:
        raise ValueError(f"pieces that join words are not supported: {joined[:3]}")
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain},
                      min(model.get_score(i) for i in ids) - UNKNOWN_PENALTY, any(model.is_byte(i) for i in ids))


def scores_by_rank(vocabulary: Vocabulary) -> Vocabulary:
    """The vocabulary with log-probabilities by Zipf's law, for files whose scores are merge ranks.

    A merge rank says how early a piece was found, not how likely it is, and sums of ranks
    mean nothing. Early pieces are the frequent ones, so the n-th best piece gets a share in
    proportion to 1 / n. Scores are whole 1024ths, whose sums are exact.
    """
    order = sorted(vocabulary.scores, key=lambda piece: -vocabulary.scores[piece])
    total = sum(1 / n for n in range(1, len(order) + 1))
    scores = {piece: -round(1024 * math.log(n * total)) / 1024 for n, piece in enumerate(order, 1)}
    return Vocabulary(scores, min(scores.values(), default=0.0) - UNKNOWN_PENALTY, vocabulary.has_bytes)


class PieceCounter:
    """Counts the pieces of texts, section by section.

    A section is a run of spaces with all that follows up to the next space. No
    piece reaches from one section into the next, so each distinct one of a task is
    counted once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = ahocorasick.Automaton()
        self.single = {p for p in vocabulary.scores if len(p) == 1}
        for piece, score in vocabulary.scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        if len(self.pieces):
            self.pieces.make_automaton()
        self.known = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)

    def count(self, text: str) -> int:
        """Pieces on the best path through ``text``, whose spaces are written as the sign for a space."""
        unknown, has_bytes = self.vocabulary.unknown, self.vocabulary.has_bytes
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.pieces.iter(text) if len(self.pieces) else ():
            ends[end].append(piece)
        best, count, open_ = [0.0], [0], [False]
        for end, char in enumerate(text):
            top, start = None, end
            for length, score in ends[end]:
                score += best[end + 1 - length]
                if top is None or score > top or score == top and end + 1 - length < start:
                    top, start = score, end + 1 - length
            lost = char not in self.single and (top is None or best[end] + unknown > top)
            if lost:
                best.append(best[end] + unknown)
                count.append(count[end] + (len(char.encode()) if has_bytes else not open_[end]))
            else:
                best.append(top)
                count.append(count[start] + 1)
            open_.append(lost)
        return count[-1]

    def count_block(self, block: w.Block) -> np.ndarray:
        space = block.data == 32
        # A written sign for a space stands for one.
        before = np.zeros(len(space), bool)
        before[1:] = space[:-1]
        before[3:] |= (block.data[:-3] == 0xE2) & (block.data[1:-2] == 0x96) & (block.data[2:-1] == 0x81)
        heads = np.unique(block.offsets[:-1][np.diff(block.offsets) > 0])
        cuts = space & ~before
        cuts[heads] = True
        start = np.flatnonzero(cuts)
        if not len(start):
            return np.zeros(block.rows, np.int64)
        end, is_head = np.append(start[1:], len(space)), np.isin(start, heads)
        hashes, first, back = np.unique(w.hash_spans(block.data, start, end) + is_head.astype(np.uint64),
                                        return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        counts = np.zeros(len(hashes), np.int64)
        counts[~new] = self.counts[at[~new]]
        # The tokenizer puts a space before each text.
        counts[new] = [self.count((" " * int(is_head[i]) + block.data[start[i]:end[i]].tobytes().decode()).replace(" ", SPACE))
                       for i in first[new]]
        if len(self.known) > KNOWN_SECTIONS:
            self.known, self.counts = hashes, counts
        elif new.any():
            order = np.argsort(known := np.concatenate([self.known, hashes[new]]), kind="stable")
            self.known, self.counts = known[order], np.concatenate([self.counts, counts[new]])[order]
        return w.per_row(np.searchsorted(block.offsets, start, "right") - 1, block.rows, counts[back])


def token_count(vocabulary: Vocabulary, text: str | Column) -> Column:
    """Pieces in each whole text; none in a null or empty one."""
    def prepare():
        counter = PieceCounter(vocabulary)
        return lambda block: {"n": counter.count_block(block)}

    return w.text_function("struct<n:bigint>", pa.schema([("n", pa.int64())]), prepare)(text)["n"]


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every whole text of ``documents``; one row (doc_id, n_tokens) per row of the table.

    ``model_path`` names the SentencePiece file of a unigram tokenizer, whose tokens are
    counted. Without it, the counts are those of a unigram tokenizer with the pieces of
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names, scored by rank
    (see ``scores_by_rank``). That file's own tokenizer merges pairs instead; on ordinary
    text its counts differ by about one percent.
    """
    if model_path:
        vocabulary = read_vocabulary(model_path)
    else:
        vocabulary = scores_by_rank(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return read_table(spark, data_dir, "documents").select("doc_id", token_count(vocabulary, "text").alias("n_tokens"))
