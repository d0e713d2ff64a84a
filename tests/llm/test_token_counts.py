import math
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from fuelcast.llm import token_counts, words


@pytest.fixture(scope="module")
def unigram():
    """A unigram tokenizer: the pieces of the installed vocabulary, scored by the logarithm of their rank."""
    proto = model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for rank, piece in enumerate(proto.pieces):
        if piece.type == model_pb2.ModelProto.SentencePiece.NORMAL:
            # Sixteenths keep sums exact, and many of them equal.
            piece.score = -round(16 * math.log(rank)) / 16
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


def counted(model, texts):
    counter = token_counts.PieceCounter(token_counts.vocabulary_of(model))
    return np.concatenate([counter.count_block(b) for b in words.blocks(pa.array(texts, pa.string()), 64)]).tolist()


def test_counts_equal_the_tokenizers(unigram):
    texts = ["The quick brown fox.", "", " ", "  two  spaces ", "line\nend\r\n\ttab", "naïve café 東京 😀😀", "▁ sign▁s ▁▁ x",
             "thereupon " * 50, "a" * 3000, "  odd\x00", "same same same"]
    assert counted(unigram, texts) == [len(unigram.encode(t)) for t in texts]


def test_counts_on_corpus(unigram, spark, sf_small):
    texts = [r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    assert counted(unigram, texts) == [len(unigram.encode(t)) for t in texts]


def test_query_function_handles_nulls(unigram, spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (3, "one two")], "doc_id bigint, text string")
    counts = docs.select("doc_id", token_counts.token_count(token_counts.vocabulary_of(unigram), "text").alias("n"))
    assert sorted(map(tuple, counts.collect())) == [(1, 0), (2, 0), (3, 2), (3, 2)]
    assert docs.limit(0).select(token_counts.token_count(token_counts.vocabulary_of(unigram), "text")).collect() == []


def test_scores_by_rank(spark, sf_small):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranked = token_counts.scores_by_rank(token_counts.vocabulary_of(model))

    # Exactly the counts of a unigram tokenizer with these scores.
    proto = model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = ranked.scores.get(piece.piece, piece.score)
    unigram = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.document_tokens(spark, sf_small).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    assert counts == {i: len(unigram.encode(t or "")) for i, t in texts.items()}

    # And close to those of the tokenizer that merges pairs by the ranks.
    text = " ".join(token_counts.__doc__.split()) + " The weather turned cold, and most of the visitors went home before the evening."
    counter = token_counts.PieceCounter(ranked)
    count = sum(counter.count_block(b)[0] for b in words.blocks(pa.array([text])))
    assert abs(count / len(model.encode(text)) - 1) < 0.05
