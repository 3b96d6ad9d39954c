"""The prefix trie compared with one built in a dictionary."""

import hashlib
import random

import pytest

from reelstats.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in under)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
            sum(children(n) == 0 for n in under), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


# With 4 cells nearly every prefix looks shared; the result has to be the same.
@pytest.mark.parametrize("cells", [4, 64, 2**20])
def test_trie_equals_a_plain_one(spark, cells):
    # Made up for the test: few different turns, so that many prefixes are shared.
    draw = random.Random(3)
    conversations = {c: [(draw.choice(("user", "a")), draw.choice(("", "é", "xy", "long " * 9))) for _ in range(draw.choice((0, 1, 2, 3, 4, 9)))] for c in range(90)}
    conversations |= {100 + c: [("user", "same"), ("a", "b" * c)] for c in range(30)} | {200 + c: [("user", "same"), ("a", "copy")] for c in range(30)}
    rows = [(c, None if t == 0 else t * 2, role, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), COLUMNS).selectExpr("text", "role", "turn", "conv_id", "1 AS node", "2 AS depth").repartition(6)
    listed = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    found = prefix_trie(df, listed, sketch_cells=cells).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_one_conversation_and_none(spark):
    one = spark.createDataFrame([(7, 0, "user", "x" * 200_000), (7, 0, "user", "x" * 200_000)], COLUMNS)
    turn = ("user", "x" * 200_000)
    assert {tuple(r) for r in prefix_trie(one).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()} == plain_trie({7: [turn, turn]})
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).collect() == []
