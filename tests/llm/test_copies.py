"""Near duplicates, repeated strings, benchmark leaks and neighbours against brute force."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from reelstats.llm import repeated_text
from reelstats.llm.decontaminate import find_leaks
from reelstats.llm.jaccard_join import described, join_similar
from reelstats.llm.neighbours import nearest_neighbours
from reelstats.llm.repeated_text import remove_repeats, without_repeats
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, node string, n_links int, kept string"


def documents(spark):
    """Made up for the test: near and exact copies, shared passages, odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    passage = " ".join(word() for _ in range(60))
    texts += [f"{word()} {passage} {word()}" for _ in range(5)] + [None, None, "", "...", "é" * 200, "é" * 130, "One two", "one, TWO!", "la " * 500, "la " * 400]
    rng.shuffle(texts)
    return spark.createDataFrame([(i * 3, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


def test_similar_documents_are_those_of_all_pairs(spark):
    df = documents(spark)
    words = {r.doc_id: tuple("".join(c if c.isalnum() else " " for c in (r.text or "").lower()).split()) for r in df.collect()}
    sets = {i: {w[k : k + 5] for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    first = {}
    for i in sorted(words):
        if words[i]:
            first.setdefault(words[i], i)
    nodes, label = list(first.values()), {i: first.get(words[i], i) for i in words}
    links = [(a, b) for a in nodes for b in nodes if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    component = {i: i for i in nodes}
    for _ in nodes:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    expected = {i: (component.get(label[i], i), sum(a == label[i] for a, _ in links)) for i in words}
    assert {r.doc_id: (r.class_id, r.n_links) for r in join_similar(df).collect()} == expected
    assert join_similar(df.limit(0)).count() == 0


def plain_search(df):
    """Bytes, removed bytes, runs of them and the rest of each document, by looking up every string."""
    seen, expected = set(), {}
    for row in sorted(df.collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data), dtype=bool)
        for p, string in enumerate(strings):
            if string in seen:
                gone[p : p + 50] = True
        seen.update(strings)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[row.doc_id] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return expected


def test_memory_for_describing_texts_does_not_grow_with_the_batch():
    texts = [f"text {i} " + " ".join(str(i * k) for k in range(400)) for i in range(2000)]
    batch = pa.record_batch({"doc_id": list(range(2000)), "text": texts})
    tracemalloc.start()
    try:
        ids = [i for part in described([batch]) for i in part["doc_id"].to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 80_000_000
    finally:
        tracemalloc.stop()
    assert ids == list(range(2000))


def test_removed_bytes_are_those_of_a_plain_search(spark):
    df = documents(spark)
    expected = plain_search(df)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df).collect()}
    assert found == expected
    left = without_repeats(df)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {i for i, e in expected.items() if not e[1] or e[3].decode("utf-8", "ignore").strip()}


def test_no_task_holds_all_stretches_beside_a_common_passage(spark, monkeypatch):
    # Made up for the test: one passage with other words around it in every document.
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    passage = words(40)
    df = spark.createDataFrame([(i, f"{words(15)} {passage} {words(15)}") for i in range(120)] + [(200, "la " * 400), (201, "la " * 500)], "doc_id long, text string")
    held = []

    def watched(stretches, ranges=repeated_text.repeated_ranges):
        held.extend(stretches.groupBy("key").agg(F.sum(F.length("bytes")).alias("n")).collect())
        return ranges(stretches)

    monkeypatch.setattr(repeated_text, "CROWDED_BYTES", 2_000, raising=False)
    monkeypatch.setattr(repeated_text, "repeated_ranges", watched)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df).collect()}
    assert found == plain_search(df)
    assert max((r.n for r in held), default=0) <= 2_000


def test_leaks_with_other_names_numbers_and_units(spark):
    # Made up for the test.
    item = "How far does Anna walk if she covers 12 km on each of the first 3 days and Anna rests after that"
    changed = item.replace("Anna", "Boris").replace("12", "7.5").replace("km", "miles")
    twisted = item.replace("Anna walk", "Boris walk").replace("Anna rests", "Clara rests")
    df = spark.createDataFrame([(1, f"before {item} after"), (2, changed), (3, twisted), (4, "nothing of the kind is in here at all today"), (5, None), (6, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item, "a"), (9, item, "a"), (8, None, "b"), (7, "short", "c")], "item_id long, text string, doc_id string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, items).collect()} == {(1, 9), (2, 9)}
    assert find_leaks(df, items.limit(0)).count() == 0


def test_leaks_with_one_changed_occurrence(spark):
    # Made up for the test.
    named = "Every morning Anna takes the early train to the harbour and sells fresh bread there until noon when Anna goes home"
    counted = "A farmer puts 5 apples and 5 pears into a large wooden box and then carries it slowly up the hill to the old market"
    df = spark.createDataFrame([(1, named.replace("when Anna", "when Clara")), (2, counted.replace("5 apples", "6 apples").replace("5 pears", "7 pears"))], "doc_id long, text string")
    items = spark.createDataFrame([(1, named), (2, counted)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, items).collect()} == {(1, 1), (2, 2)}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 8)).astype(np.float32)
    vectors[300:] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 400, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        scores = vectors.astype(float) @ vectors[query].astype(float)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:20]
        assert [r.rank for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 20 * 20
    assert {r.query_id for r in found} == set(range(0, 400, 20))


def test_a_group_without_links_from_outside_still_gets_all_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = np.zeros((218, 9), dtype=np.float32)
    vectors[:200, :8] = rng.standard_normal((200, 8))
    vectors[200:, 8] = 5
    vectors[200:, :8] = rng.standard_normal((18, 8)) / 1000
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = [r.vec_id for r in nearest_neighbours(df, F.col("vec_id") == 200).orderBy("rank").collect()]
    assert len(found) == 20 and set(found[:17]) == set(range(201, 218))


def test_exact_copies_of_items_without_a_usable_window(spark):
    # Made up for the test.
    items = [(1, "What is the capital of France?"), (2, "12 + 30 = ?"), (3, "WHICH OF THESE PLANETS HAS THE MOST KNOWN MOONS TODAY"), (4, "?!")]
    texts = [f"Quiz: {text} Answer below." for _, text in items] + ["What is the capital of Spain?", "WHICH OF THESE PLANETS HAS THE MOST KNOWN RINGS TODAY", None]
    df = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_windows, r.n_matched) for r in found) == [(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 1, 1)]
