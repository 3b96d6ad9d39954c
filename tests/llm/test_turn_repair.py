"""Repairs compared with a search through every edit sequence."""

import hashlib
import random
import re

from reelstats.llm.turn_repair import cheapest_edits, repair_turns, report_repairs

COLUMNS = "conv_id long, turn long, role string, text string"


def exhaustive(codes):
    """Least (cost, edits) by relaxing all labels until nothing changes."""
    n, labels = len(codes), {(0, ""): (0, "")}
    changed = True
    while changed:
        changed = False
        for (i, last), (cost, edits) in list(labels.items()):
            expected = "a" if last == "u" else "u"
            steps = [("I", i, expected, 5)]
            if i < n:
                steps.append(("D", i + 1, last, 2))
                if not codes[i] & 8:
                    extra, role = (5 if codes[i] & 4 else 0), "?sua"[codes[i] & 3]
                    if role == expected or (role == "s" and last == ""):
                        steps.append(("K", i + 1, role, extra))
                    steps.append(("R", i + 1, expected, 1 + extra))
            for letter, j, after, more in steps:
                label = (cost + more, edits + letter)
                if label < labels.get((j, after), (10**9, "")):
                    labels[j, after] = label
                    changed = True
    return min(labels[key] for key in ((n, ""), (n, "a")) if key in labels)


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(5)
    for _ in range(3000):
        codes = bytes(draw.choice((0, 1, 2, 2, 3, 3, 6, 7, 10, 5)) for _ in range(draw.randrange(9)))
        assert cheapest_edits(codes) == exhaustive(codes), codes


def test_long_conversations_take_time_in_proportion():
    cost, edits = cheapest_edits(bytes([1] + [2, 3] * 50_000 + [2]))
    assert (cost, len(edits)) == (2, 100_002)


def plain_report(rows):
    """Faults and repair of one conversation's rows, counted one by one."""
    seen, codes, counts, kept = set(), [], dict(blank=0, duplicate=0, truncated=0), []
    for _, turn, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        codes.append("sua".find(role[:1] or "?") + 1 | {"truncated": 4, None: 0}.get(fault, 8))
    cost, edits = exhaustive(codes)
    rows_left, last = iter(rows), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows_left)[2:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            kept.append((edit, role, text))
            last = role[0]
    turns = [r[1] for r in rows if r[1] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in kept).encode()).hexdigest()
    return (gaps, *counts.values(), illegal, cost, edits, digest), kept


def test_reports_and_turns_equal_plain_ones(spark):
    # Made up for the test: turns with every fault, null turns and unknown roles.
    draw = random.Random(8)
    texts = ["Yes.", "No!", "cut off", "", " \n\t", "\xa0", "é?  ", "Why?\n", "a.\x1f"]
    conversations = {}
    for conv in range(60):
        turns = sorted(draw.sample(range(12), draw.randrange(1, 8)))
        rows = [(conv, None if conv % 9 == 0 and i == 0 else turn, draw.choice(("user", "assistant", "system", "tool", "", "User")), draw.choice(texts)) for i, turn in enumerate(turns)]
        conversations[conv] = rows
    rows = [row for own in conversations.values() for row in own]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), COLUMNS).selectExpr("text", "conv_id", "role", "turn", "1 AS digest", "2 AS pass").repartition(5)
    listed = spark.createDataFrame([(i,) for i in [*range(61), 60]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in report_repairs(df, listed).collect()}
    expected = {conv: plain_report(own) for conv, own in conversations.items()}
    assert found == {conv: report for conv, (report, _) in expected.items()} | {60: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    repaired = {}
    for row in sorted(repair_turns(df).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired.setdefault(row.conv_id, []).append((row.edit, row.role, row.text))
    assert repaired == {conv: kept for conv, (_, kept) in expected.items() if kept}


def test_nulls_repeats_ties_and_no_rows(spark):
    # Made up for the test.
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "b."), (None, 0, "user", "x" * 100_000 + ".")]
    found = {r.conv_id: r for r in report_repairs(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert (found[1].blank, found[1].duplicate, found[1].gaps) == (1, 1, 0)
    assert found[None].audit == "D" and found[None].cost == 2
    empty = spark.createDataFrame([], COLUMNS)
    assert report_repairs(empty).collect() == [] and repair_turns(empty).collect() == []
