"""The trie found by peeling equals one built conversation by conversation."""

import random

from fuelcast.llm import conversation_trie
from tests.llm import plain

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def made_up_chats() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats of few different turns, so that many start alike; copies, empty ones and a very long one."""
    rng = random.Random(8)
    chats = {i: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.randint(0, 5))] for i in range(300)}
    chats |= {i: [("user", "hello"), ("assistant", "yes?")] for i in range(300, 700)}
    long = [("user", str(k)) for k in range(900)]
    return chats | {700: long, 701: long[:899] + [("user", "end")], 702: long[:450]}


def figures(nodes):
    return sorted(tuple(-1 if v is None else v for v in r) for r in nodes.collect())


def test_trie_equals_the_direct_one(spark, monkeypatch):
    chats = made_up_chats()
    # A null turn comes first; a null role or text is an empty one.
    rows = [(c, k or None, role or None, text or None, "taken name") for c, turns in chats.items()
            for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    assert figures(conversation_trie.prefix_trie(turns, ids)) == plain.prefix_trie(chats)
    spoken = {c: t for c, t in chats.items() if t}
    # Blocks of few conversations share most nodes with each other.
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert figures(conversation_trie.prefix_trie(turns)) == plain.prefix_trie(spoken)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
