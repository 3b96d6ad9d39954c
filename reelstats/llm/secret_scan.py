"""Finding passwords, keys and tokens in texts with an inverted index of trigrams.

Each rule is a regular expression.  Three-letter strings that every match has
to contain make a Boolean query over an index from trigram to documents; only
documents that satisfy it are searched for the rule.  A rule without such
trigrams is searched for everywhere.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _constants as codes
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.batches import without
from reelstats.llm.expressions import let
from reelstats.llm.stored import store
from reelstats.sources import read_tables

SPAN_TYPE = "array<struct<start:bigint,rule:int,end:bigint,kind:string>>"
# Strings followed side by side while a rule's trigrams are derived, and trigrams looked up per string.
MOST_STRINGS = 64
MOST_TRIGRAMS = 60
SUMMED_AT_ONCE = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


COMMON_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Whole runs only; shorter ones aren't even matched, as prose is full of them.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
# Tokens and keys that their issuers mark with a fixed beginning.
MARKED_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = COMMON_RULES + MARKED_RULES


def _strings(item: tuple) -> set[str] | None:
    """All strings that a piece of a pattern matches, in lower case, or None if they are many or unknown."""
    op, arg = item
    if op in (codes.AT, codes.ASSERT, codes.ASSERT_NOT):
        return {""}
    if op is codes.LITERAL:
        return {chr(arg).lower()}
    if op is codes.IN:
        return {chr(c).lower() for _, c in arg} if all(kind is codes.LITERAL for kind, _ in arg) else None
    if op is codes.SUBPATTERN:
        return _joined(arg[-1])
    if op is codes.BRANCH:
        branches = [_joined(branch) for branch in arg[1]]
        return None if None in branches else set().union(*branches)
    if op in (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT) and arg[1] == 1:
        once = _joined(arg[2])
        return once and (once if arg[0] else once | {""})
    return None


def _joined(items: Iterable[tuple]) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in itertools.product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that a text needs to match ``pattern``: of every clause, all trigrams of some alternative.

    Trigrams are in lower case.  No clauses means that the pattern has no
    mandatory trigram.
    """
    clauses, runs = [], {""}

    def close() -> None:
        sets = {frozenset(run[i : i + 3] for i in range(len(run) - 2)) for run in runs}
        if all(sets):
            least = [s for s in sets if not any(other < s for other in sets)]
            clauses.append(sorted((frozenset(sorted(s)[:MOST_TRIGRAMS]) for s in least), key=sorted))

    for item in _parser.parse(pattern):
        more = _strings(item)
        if more is None or len(runs) * len(more) > MOST_STRINGS:
            close()
            runs = more or {""}
        else:
            runs = {a + b for a, b in itertools.product(runs, more)}
    close()
    return clauses


def trigram_postings(documents: DataFrame, trigrams: Sequence[str], key: Column, text: Column) -> DataFrame:
    """The inverted index: a (trigram, document) row for each of ``trigrams`` that a text holds, in any case."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    held = let(F.lower(text), lambda lowered: F.filter(wanted, lambda t: F.contains(lowered, t)))
    return documents.select(F.explode(held).alias("trigram"), key.alias("document"))


def find_suspects(postings: DataFrame, queries: dict[int, list[list[frozenset[str]]]]) -> DataFrame:
    """(document, rules): the numbers of the rules whose query a document satisfies, by intersecting postings.

    A document's trigrams set one bit each, so repeated postings change
    nothing, and tasks send one row per document and alternative at most.
    """
    terms = [
        (trigram, rule, clause, choice, 1 << bit, (1 << len(needed)) - 1)
        for rule, clauses in queries.items()
        for clause, choices in enumerate(clauses)
        for choice, needed in enumerate(choices)
        for bit, trigram in enumerate(sorted(needed))
    ]
    spark = postings.sparkSession
    looked_up = spark.createDataFrame(terms, "trigram string, rule int, clause int, choice int, bit long, all_bits long")
    sizes = spark.createDataFrame([(rule, len(clauses)) for rule, clauses in queries.items()], "rule int, n_clauses int")
    held = postings.join(looked_up, "trigram").groupBy("document", "rule", "clause", "choice", "all_bits").agg(F.bit_or("bit").alias("bits"))
    clauses = held.where(F.col("bits") == F.col("all_bits")).groupBy("document", "rule").agg(F.count_distinct("clause").alias("n_held"))
    return clauses.join(sizes, "rule").where(F.col("n_held") == F.col("n_clauses")).groupBy("document").agg(F.collect_set("rule").alias("rules"))


def running_totals(values: Column) -> Column:
    """0 and the sums of the first 1, 2, ... values, summed a few hundred at a time as every step copies its array."""

    def add(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(F.element_at(done, -1) + value))

    def add_part(done: Column, first: Column) -> Column:
        part = F.aggregate(F.slice(values, first, SUMMED_AT_ONCE), F.slice(done, -1, 1), add)
        return F.concat(done, F.slice(part, F.lit(2), F.lit(SUMMED_AT_ONCE)))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(SUMMED_AT_ONCE)), F.array(F.lit(0).cast("long")), add_part)


def find_spans(text: Column, rule: Rule, number: int) -> Column:
    """Spans of the rule's matches, leftmost first and not overlapping, without those that are too short.

    Spark returns matches without places, so these follow from the lengths of
    the matches and of the pieces between them.
    """
    nothing = F.array().cast(SPAN_TYPE)

    def located(matches: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
        gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches))
        steps = F.zip_with(gaps, matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("long"))
        ends = F.slice(let(steps, running_totals), F.lit(2), F.size(matches))
        sizes = F.zip_with(matches, values, lambda match, value: F.struct(F.length(match).alias("all"), F.length(value).alias("value")))
        spans = F.zip_with(ends, sizes, lambda end, size: F.when(
            size["value"] >= rule.min_chars,
            F.struct((end - size["all"]).alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind")),
        ))
        return F.when(F.size(matches) == 0, nothing).otherwise(F.filter(spans, lambda span: span.isNotNull()).cast(SPAN_TYPE))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), located)


def scan_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``documents``, with ``secrets``: the spans found in the whole text.

    A span has start and end in characters (end exclusive), the rule's place in
    ``rules`` and its kind; spans are ordered by start, then by rule.  A null
    text has none.  Rows may repeat and ``key`` may be null.  A column named
    ``secrets`` is replaced.
    """
    queries = {number: query for number, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    whole, document = F.coalesce(F.col(text), F.lit("")), F.xxhash64(key)
    suspected = F.array().cast("array<int>")
    rows = without(documents, ["secrets"])
    columns = rows.columns
    if queries:
        trigrams = sorted({t for query in queries.values() for choices in query for needed in choices for t in needed})
        # Stored, so that Spark knows its size when it chooses how to join.
        suspects = store(find_suspects(trigram_postings(documents, trigrams, document, whole), queries), "suspects")
        suspects = suspects.select(F.col("document").alias("_document"), F.col("rules").alias("_suspected"))
        rows = rows.join(suspects, document == F.col("_document"), "left")
        suspected = F.coalesce(F.col("_suspected"), suspected)
    found = [
        F.when(F.array_contains(suspected, number), find_spans(whole, rule, number)).otherwise(F.array().cast(SPAN_TYPE)) if number in queries else find_spans(whole, rule, number)
        for number, rule in enumerate(rules)
    ]
    return rows.select(*[F.col(f"`{c.replace('`', '``')}`") for c in columns], F.sort_array(F.concat(*found)).alias("secrets"))


def run_scan_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets of every document: counts of the common kinds, a digest of their spans, and all spans as text."""
    (documents,) = read_tables(spark, table_dir, "documents")
    scanned = scan_secrets(documents.select("doc_id", "text")).select("doc_id", "secrets")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in COMMON_RULES]
    common = F.filter("secrets", lambda s: s["rule"] < len(COMMON_RULES))
    return scanned.select("doc_id", *counts, F.sha2(written(common), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
