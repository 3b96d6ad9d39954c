"""Misspelt titles against a comparison of all titles."""

import random

from reelstats.plans.misspellings import MISSPELT_TITLES_SQL, misspelt_titles, run_misspelt_titles
from tests.compare import assert_same_rows, duckdb_result, table_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_all_pairs_are_found(spark):
    draw = random.Random(6)
    titles = {"".join(draw.choices("abé😀 ", k=draw.randrange(1, 9))) for _ in range(150)}
    for length in (12, 19, 23, 160):
        base = "".join(draw.choices("abcdefgh ", k=length))
        for _ in range(40):
            edited = list(base)
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(edited))
                edited[at : at + draw.randrange(2)] = draw.choice(["", "x", "é"])
            titles.add("".join(edited))
    rows = [(t, i) for i, t in enumerate([*sorted(titles), *sorted(titles)[:9], None, ""])]
    found = misspelt_titles(spark.createDataFrame(rows, "title string, n int").repartition(5)).collect()
    ordered = sorted(titles, key=str.encode)
    want = {(a, b, d) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_keys_are_never_sent_to_every_executor(spark, capsys):
    misspelt_titles(spark.createDataFrame([("Rain",), ("Rein",)], "title string").limit(2)).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_matches_reference_sql(spark):
    folder = table_dir("sf0.01")
    assert_same_rows(run_misspelt_titles(spark, folder), duckdb_result(folder, MISSPELT_TITLES_SQL), ["title", "other_title"])
