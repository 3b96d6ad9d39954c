"""The corpus pipeline on a few documents, each made up for the test to be caught by one stage."""

import random

import corpus_pipeline

ENGLISH = "the old ferry crossed every morning before sunrise with letters bread and two sleepy passengers who never spoke about the weather or the river".split()
GERMAN = "die alte mühle stand am rand des dorfes und jeden abend hörte man das wasser über die steine laufen bis der müller endlich schlafen ging".split()


def prose(words, seed, length=60):
    return " ".join(random.Random(seed).choices(words, k=length)) + "."


def test_every_stage_takes_effect(spark, scratch_dir):
    passage = "Visitors are asked to leave their umbrellas, boats and questions at the northern gate."
    item = "A lighthouse keeper climbs forty steps each night and counts seven ships before the lamp goes out near the harbour wall; how many nights pass"
    documents = [
        (1, prose(ENGLISH, 1), "en"), (2, prose(GERMAN, 2), "de"), (3, prose(GERMAN, 3), None),
        (4, None, "en"), (5, "12 34 --", "en"), (6, prose(ENGLISH, 1), "en"),
        (7, prose(ENGLISH, 7) + " " + passage, "en"), (8, prose(ENGLISH, 8) + " " + passage, "en"), (9, prose(ENGLISH, 9) + " " + item, "en"),
    ]
    spark.createDataFrame(documents, "doc_id long, text string, lang string").selectExpr("doc_id", "text", "lang", "'web' AS source", "CAST(length(text) AS BIGINT) AS n_chars").write.parquet(scratch_dir + "/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    # Left out: no letters (4, 5), a copy of 1 (6), a benchmark item (9).
    assert kept.keys() == {1, 2, 3, 7, 8}
    assert kept[3].lang == "de"
    assert passage in kept[7].text and passage not in kept[8].text and kept[8].text.startswith(prose(ENGLISH, 8)[:-1])
    assert kept[1].text == prose(ENGLISH, 1) and kept[8].n_chars == len(kept[8].text)
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "language identification"
