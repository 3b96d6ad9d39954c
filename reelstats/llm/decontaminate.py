"""Finding documents that contain evaluation items, also with other numbers, names or units."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.expressions import let
from reelstats.sources import read_tables

WINDOW_WORDS = 8
# A window with fewer ordinary words than this says too little.
LITERAL_WORDS = 5
# So many matching windows in a row are 13 shared words; shorter items need half of theirs.
ENOUGH_WINDOWS = 6
# Rows of evaluation windows that are broadcast at once, about 300 bytes each.
BLOCK_ROWS = 50_000

NUMBER, NAME, UNIT = "#", "@", "%"
# Measurement units that may be exchanged for one another in a rewritten question.
UNITS = (
    "cm", "cups", "days", "degrees", "dollars", "euros", "feet", "ft", "grams", "hours", "inches", "kg",
    "kilograms", "kilometers", "kilometres", "km", "kmh", "lb", "liters", "litres", "mb", "meters", "metres",
    "mg", "miles", "minutes", "ml", "mm", "months", "mph", "ounces", "oz", "percent", "pounds", "seconds",
    "tons", "weeks", "yards", "years",
)


def split_words(text: Column) -> Column:
    """Runs of letters and digits; a decimal or thousands mark between digits keeps a number whole."""
    whole = F.regexp_replace(text, r"(\d)[.,](?=\d)", "$1·")
    return F.filter(F.split(whole, r"[^\p{L}\p{M}\p{N}·]+"), lambda w: w != "")


def template(words: Column) -> Column:
    """Words with numbers, names (anything with a capital letter) and units replaced by their kind."""
    return F.transform(
        words,
        lambda w: F.when((w >= "0") & (w < ":"), F.lit(NUMBER)).when(F.lower(w) != w, F.lit(NAME)).when(w.isin(*UNITS), F.lit(UNIT)).otherwise(w),
    )


def window_hashes(words: Column, width: int = WINDOW_WORDS) -> Column:
    """A hash of each run of ``width`` words, in order."""

    def hashes(words: Column) -> Column:
        starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))

    return let(words, hashes)


def item_windows(items: DataFrame) -> DataFrame:
    """One row per usable window of each evaluation item: hash, item_id, item_at, item_words, pattern, n_windows."""
    worded = items.select("item_id", split_words(F.col("text")).alias("words")).withColumn("template", template(F.col("words")))
    placed = worded.select("item_id", "words", "template", F.posexplode(window_hashes(F.col("template"))).alias("item_at", "hash"))
    at = F.col("item_at") + 1
    windows = placed.select("item_id", "item_at", "hash", F.slice("words", at, WINDOW_WORDS).alias("item_words"), F.slice("template", at, WINDOW_WORDS).alias("pattern"))
    literal = F.size(F.filter("pattern", lambda w: ~w.isin(NUMBER, NAME, UNIT)))
    usable = windows.where(literal >= LITERAL_WORDS).distinct()
    return usable.join(usable.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows")), "item_id")


def matched_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Document windows that share a template with a window of a broadcast block of items."""
    worded = documents.select("doc_id", split_words(F.col("text")).alias("words"))
    exploded = worded.select("doc_id", "words", F.posexplode(window_hashes(template(F.col("words")))).alias("doc_at", "hash"))
    matched = exploded.join(F.broadcast(windows), "hash")
    doc_words = F.slice("words", F.col("doc_at") + 1, WINDOW_WORDS)
    slots = F.filter(
        F.arrays_zip(F.col("pattern"), F.col("item_words").alias("item_word"), doc_words.alias("doc_word")),
        lambda s: s["pattern"].isin(NUMBER, NAME, UNIT),
    )
    return matched.select("doc_id", "item_id", "n_windows", "item_at", (F.col("doc_at") - F.col("item_at")).alias("shift"), slots.alias("slots"))


def find_exact_copies(documents: DataFrame, items: DataFrame, windows: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item without a usable window, or None if there is no such item.

    An item is looked up by its first words, WINDOW_WORDS at most, and then compared whole.
    """
    worded = items.select("item_id", split_words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0).distinct()
    whole = worded.join(windows.select("item_id").distinct(), "item_id", "left_anti").withColumn("width", F.least(F.size("item_words"), F.lit(WINDOW_WORDS)))
    counts = whole.groupBy("width").count().collect()
    found = []
    for width, count in sorted(counts):
        filed = whole.where(F.col("width") == width).withColumn("hash", F.xxhash64(F.slice("item_words", 1, width)))
        texts = documents.select("doc_id", split_words(F.col("text")).alias("words"))
        placed = texts.select("doc_id", "words", F.posexplode(window_hashes(F.col("words"), width)).alias("doc_at", "hash"))
        n_blocks = -(-count // BLOCK_ROWS)
        for n in range(n_blocks):
            block = filed.where(F.pmod(F.xxhash64("item_id", "item_words"), F.lit(n_blocks)) == n)
            same = F.slice("words", F.col("doc_at") + 1, F.size("item_words")) == F.col("item_words")
            found.append(placed.join(F.broadcast(block), "hash").where(same).select("doc_id", "item_id"))
    if not found:
        return None
    return functools.reduce(DataFrame.unionAll, found).distinct().select("doc_id", "item_id", F.lit(1).cast("long").alias("n_windows"), F.lit(1).alias("n_matched"))


def windows_without_conflict(windows: Column) -> Column:
    """Places of one copy's windows whose values fit together, from structs of item_at and slots.

    A value of the item that stands for several values of the document is in
    conflict.  Only windows where it is replaced go; where the document has the
    item's own value, nothing was changed.  A name that became several others
    makes the copy another text of the same form, unless half of the item's
    windows are left.
    """

    def in_conflict(pairs: Column) -> Column:
        ordered = F.array_sort(F.transform(pairs, lambda p: p["item_word"]))
        return let(ordered, lambda words: F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1))))

    def places(pairs: Column) -> Column:
        def fitting(conflicts: Column) -> Column:
            replaced = lambda s: (s["item_word"] != s["doc_word"]) & F.array_contains(conflicts, s["item_word"])
            left = F.array_distinct(F.transform(F.filter(windows, lambda w: ~F.exists(w["slots"], replaced)), lambda w: w["item_at"]))
            own = F.transform(F.filter(pairs, lambda p: p["item_word"] == p["doc_word"]), lambda p: p["item_word"])
            split = F.exists(pairs, lambda p: (p["pattern"] == NAME) & F.array_contains(conflicts, p["item_word"]) & ~F.array_contains(own, p["item_word"]))
            return let(left, lambda found: F.when(split & (2 * F.size(found) < F.col("n_windows")), F.array().cast("array<int>")).otherwise(found))

        return let(in_conflict(pairs), fitting)

    return let(F.array_distinct(F.flatten(F.transform(windows, lambda w: w["slots"]))), places)


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id) where the document contains the item, with matched and usable windows.

    Both texts become templates: typed placeholders for numbers, names and
    units.  Documents are compared with all items by equal windows of eight
    template words; the items are broadcast in blocks of a fixed size.  Within
    one aligned copy, a value of the item must always stand for the same value
    of the document; windows where it doesn't are not counted.  A pair counts with
    13 shared words, or half of the windows of a shorter item.
    An item without a usable window, such as one under eight words, is one
    window of all its words, which the document must hold unchanged.  Texts
    without words match nothing; repeated items give one row; extra columns are
    ignored.
    """
    windows = item_windows(items)
    n_blocks = max(1, -(-windows.count() // BLOCK_ROWS))
    blocks = [windows.where(F.pmod(F.xxhash64("hash", "item_at", "item_id"), F.lit(n_blocks)) == n) for n in range(n_blocks)]
    matched = functools.reduce(DataFrame.unionAll, [matched_windows(documents, block) for block in blocks])
    copies = matched.groupBy("doc_id", "item_id", "n_windows", "shift").agg(F.collect_list(F.struct("item_at", "slots")).alias("windows"))
    fitting = copies.select("doc_id", "item_id", "n_windows", windows_without_conflict(F.col("windows")).alias("places"))
    found = fitting.groupBy("doc_id", "item_id", "n_windows").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_matched"))
    leaks = found.where(F.col("n_matched") >= F.least(F.lit(ENOUGH_WINDOWS), F.ceil(F.col("n_windows") / 2)))
    exact = find_exact_copies(documents, items, windows)
    return leaks if exact is None else leaks.unionByName(exact)


def run_find_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark table."""
    documents, benchmark = read_tables(spark, table_dir, "documents", "benchmark")
    return find_leaks(documents, benchmark)


def drop_leaking(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no evaluation item."""
    return documents.join(find_leaks(documents, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)
