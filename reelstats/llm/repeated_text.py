"""Removing byte strings that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reelstats.llm.batches import without
from reelstats.llm.shingles import mix
from reelstats.llm.stored import store
from reelstats.sources import read_tables

REPEAT_BYTES = 50
# A stretch is filed under the smallest hash of its strings of this many bytes.
GRAM_BYTES = 24
CHUNK_BYTES = 100_000
# Different stretches and their occurrences that are sorted together.
SORTED_BYTES = 500_000
WAITING = 200_000
# Stretches of one key that are longer than this together are compared string by string.
CROWDED_BYTES = 1_000_000
# Ends each text in a sorted chunk; this byte never occurs in UTF-8.
END = 255
# An odd number and its inverse modulo 2**64, for digests that don't depend on where a stretch starts.
STEP = 0xD6E8FEB86659FD93
BACK_STEP = pow(STEP, -1, 2**64)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def find_stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of REPEAT_BYTES that are filed under the same key.

    Returns key, digest of the run's bytes, text number, first start and number
    of strings.  The key is taken from the string alone, so equal strings have
    equal keys wherever they are.
    """
    data = np.frombuffer(b"".join([*texts, bytes(REPEAT_BYTES)]), dtype=np.uint8).astype(np.uint64)
    for shift in (1, 2, 4):
        data = data[:-shift] | data[shift:] << np.uint64(8 * shift)
    grams = data[: len(data) - GRAM_BYTES + 8]
    for word in range(8, GRAM_BYTES, 8):
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + data[word : word + len(grams)])
    keys = _window_minima(grams, REPEAT_BYTES - GRAM_BYTES + 1)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - REPEAT_BYTES + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = keys[starts[owner] + within]
    first = np.flatnonzero((within == 0) | (keys != np.roll(keys, 1)))
    count = np.diff(first, append=len(keys))
    # The digest of a run is a difference of running sums, moved back to place 0.
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * np.cumprod(np.full(len(grams), STEP, np.uint64)))])
        begin = starts[owner[first]] + within[first]
        moved_back = np.cumprod(np.full(len(grams), BACK_STEP, np.uint64))[begin]
        digest = mix((sums[begin + count + REPEAT_BYTES - GRAM_BYTES] - sums[begin]) * moved_back)
    return keys[first].view(np.int64), digest.view(np.int64), owner[first], within[first], count


def all_stretches(documents: DataFrame) -> DataFrame:
    """(key, digest, doc_id, place) of every document's stretches; place holds the start and, in its lower half, the number of strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), [(t or "").encode() for t in batch["text"].to_pylist()]
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (stop == start or size + len(texts[stop]) <= CHUNK_BYTES):
                    size += len(texts[stop])
                    stop += 1
                keys, digests, owner, first, count = find_stretches(texts[start:stop])
                columns = [keys, digests, ids[start:stop][owner], (first << 32) + count]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "digest", "doc_id", "place"])
                start = stop

    return documents.select("doc_id", "text").mapInArrow(run, "key long, digest long, doc_id long, place long")


def sort_out_stretches(stretches: DataFrame) -> DataFrame:
    """(key, doc_id, place, is_repeat): stretches that a smaller document holds as a whole, and those whose bytes have to be compared.

    Of equal stretches, which have equal digests, only the first document's is
    left to compare, and only if another document has a different stretch of
    the same key.  Rows come in order of key, digest and document; those of a
    key that so far has a single document are held back.
    """
    names = ["key", "doc_id", "place", "is_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        shared = None
        last_key, last_digest, last_owner = None, None, 0
        for batch in batches:
            key, digest, doc, place = (c.to_numpy() for c in batch.columns)
            if not len(key):
                continue
            new = np.concatenate([[key[0] != last_key or digest[0] != last_digest], (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])])
            begin = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            owner = np.where(begin < 0, last_owner, doc[begin])
            last_key, last_digest, last_owner = key[-1], digest[-1], owner[-1]
            repeat = doc > owner
            yield pa.RecordBatch.from_arrays([*(pa.array(c[repeat]) for c in (key, doc, place)), pa.array(np.ones(repeat.sum(), bool))], names=names)

            key, doc, place = (np.concatenate([h, c[~repeat]]) for h, c in zip(held, (key, doc, place)))
            if not len(key):
                continue
            first = np.flatnonzero(np.diff(key, prepend=~key[0]))
            several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
            several |= (key[first] == shared) if shared is not None else False
            shared = key[-1] if several[-1] else None
            keep = np.repeat(several, np.diff(first, append=len(key)))
            rest = len(key) if several[-1] else first[-1]
            held = [c[rest:] for c in (key, doc, place)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[keep]) for c in (key, doc, place)), pa.array(np.zeros(keep.sum(), bool))], names=names)

    return stretches.repartition("key").sortWithinPartitions("key", "digest", "doc_id").mapInArrow(run, "key long, doc_id long, place long, is_repeat boolean")


def least_owner(texts: list[bytes], owners: np.ndarray, length: int = REPEAT_BYTES) -> list[np.ndarray]:
    """For each string of ``length`` bytes in each text, the smallest owner of a text that holds it.

    Sorts all suffixes by their first bytes, twice as many each time, and then
    extends strings backwards on the Burrows-Wheeler transform, all intervals
    of one length at a time.  A suffix preceded by byte c belongs to the
    interval of c and its interval before; so the places where the common
    prefix is shorter than the current length appear in order of their value.
    The first intervals are those of the last sort but one; it stops at ``length``.
    """
    data = np.frombuffer(b"".join([t + bytes([END]) for t in texts]), dtype=np.uint8)
    n = len(data)
    packed = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for shift in (1, 2, 4):
        packed = packed[:-shift] << np.uint64(8 * shift) | packed[shift:]
    key, depth = packed[:n], 8
    interval = np.zeros(n, dtype=np.int32)
    known = 0
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if depth >= length:
            break
        key, known = (rank << 32) + np.concatenate([rank[depth:] + 1, np.zeros(min(depth, n), np.int64)])[:n], depth
        depth *= 2
    if known:
        interval = (key[order] >> 32).astype(np.int32)
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    follower = place[(order + 1) % n]
    head = data[order]
    new_byte = np.concatenate([[True], head[1:] != head[:-1]])
    for _ in range(known, length):
        before = interval[follower]
        border = new_byte.copy()
        border[1:] |= before[1:] != before[:-1]
        interval = np.cumsum(border, dtype=np.int32)
    starts = np.flatnonzero(border)
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(owners, sizes + 1)[order]
    left = (np.repeat(np.cumsum(sizes + 1), sizes + 1) - 1 - np.arange(n))[order]
    owner = np.where(left >= length, owner, np.iinfo(np.int64).max)
    least = np.empty(n, dtype=np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner, starts), np.diff(starts, append=n))
    offsets = np.cumsum(sizes + 1) - sizes - 1
    return [least[o : o + s - length + 1] for o, s in zip(offsets, sizes)]


def cut_stretches(documents: DataFrame, shared: DataFrame) -> DataFrame:
    """The bytes of shared stretches: (key, doc_id, start, bytes), from documents of (doc_id, _source_text)."""

    def cut(ids: list, texts: list, places: list) -> pa.RecordBatch:
        sizes = [len(p) for p in places]
        own = pa.concat_arrays(places)
        spans = own.field("place").to_numpy()
        starts = spans >> 32
        ends = starts + (spans & 0xFFFFFFFF) + REPEAT_BYTES - 1
        owners = np.repeat(np.arange(len(texts)), sizes)
        strings = [texts[i][a:b] for i, a, b in zip(owners.tolist(), starts.tolist(), ends.tolist())]
        columns = [own.field("key"), pa.array(np.array(ids)[owners]), pa.array(starts), pa.array(strings, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "start", "bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, places, size = [], [], [], 0
            for number, text in enumerate(batch["_source_text"]):
                ids.append(batch["doc_id"][number].as_py())
                texts.append(text.as_py().encode())
                places.append(batch["places"][number].values)
                size += len(texts[-1])
                if size >= SORTED_BYTES:
                    yield cut(ids, texts, places)
                    ids, texts, places, size = [], [], [], 0
            if ids:
                yield cut(ids, texts, places)

    places = shared.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("places"))
    # Texts meet their places the same way at every size, so small runs tell what large ones need.
    return documents.join(places.hint("merge"), "doc_id").select("doc_id", "_source_text", "places").mapInArrow(run, "key long, doc_id long, start long, bytes binary")


def repeated_ranges(stretches: DataFrame) -> DataFrame:
    """(doc_id, first, last): byte ranges covered by strings that a smaller doc_id also holds.

    Stretches arrive by key and document.  Equal ones are sorted once, however
    often they occur.  A key with very many occurrences is answered in parts:
    all smaller documents have been seen by then.  All different stretches of a
    key are held at once, so crowded keys go to ``crowded_ranges`` instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, bytes], int] = {}
        owners: list[int] = []
        waiting: list[tuple[int, int, int]] = []
        size, at = 0, None

        def answer() -> pa.RecordBatch:
            least = least_owner([text for _, text in known], np.array(owners))
            bounds = [(int(own.min()), int(own.max())) for own in least]
            found: list[tuple[int, int, int]] = []
            for doc, start, number in waiting:
                low, high = bounds[number]
                if high < doc:
                    found.append((doc, start, start + len(least[number]) + REPEAT_BYTES - 1))
                elif low < doc:
                    covered = np.flatnonzero(np.diff(least[number] < doc, prepend=False, append=False))
                    found += [(doc, start + a, start + b + REPEAT_BYTES - 1) for a, b in covered.reshape(-1, 2).tolist()]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["doc_id", "first", "last"])

        for batch in batches:
            for key, doc, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and (len(waiting) >= WAITING or key != at and size >= SORTED_BYTES):
                    yield answer()
                    if key != at:
                        known, owners, size = {}, [], 0
                at = key
                number = known.setdefault((key, text), len(known))
                if number == len(owners):
                    owners.append(doc)
                    size += len(text)
                waiting.append((doc, start, number))
        if waiting:
            yield answer()

    return stretches.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(run, "doc_id long, first long, last long")


def crowded_keys(shared: DataFrame) -> DataFrame:
    """The keys whose stretches are too long together for one task to hold."""
    n_bytes = F.col("place").bitwiseAND(0xFFFFFFFF) + REPEAT_BYTES - 1
    return shared.groupBy("key").agg(F.sum(n_bytes).alias("n_bytes")).where(F.col("n_bytes") > CROWDED_BYTES).select("key")


def crowded_ranges(stretches: DataFrame) -> DataFrame:
    """The same ranges as ``repeated_ranges``, for keys of any size.

    Beside a passage that many documents share, nearly every document has a
    stretch of its own.  A stretch that a smaller document also holds is
    repeated whole.  The first documents of the different stretches are
    compared by single strings, so nothing has to hold all stretches of a key.
    """
    stretches = store(stretches.select("doc_id", "start", "bytes"), "crowded-stretches")
    # Stored, so that Spark can broadcast them or split a very common value over tasks.
    owners = store(stretches.groupBy("bytes").agg(F.min("doc_id").alias("owner")), "stretch-owners")
    owned = stretches.join(owners, "bytes")
    whole = owned.where(F.col("doc_id") > F.col("owner")).select("doc_id", F.col("start").alias("first"), (F.col("start") + F.length("bytes")).alias("last"))
    placed = owned.where(F.col("doc_id") == F.col("owner")).select("doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - REPEAT_BYTES)).alias("at"))
    strings = placed.select("doc_id", (F.col("start") + F.col("at")).alias("first"), F.substring("bytes", F.col("at") + 1, F.lit(REPEAT_BYTES)).alias("string"))
    least = strings.groupBy("string").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other")).where(F.col("owner") < F.col("other"))
    later = strings.join(store(least, "string-owners"), "string").where(F.col("doc_id") > F.col("owner"))
    return whole.unionByName(later.select("doc_id", "first", (F.col("first") + REPEAT_BYTES).alias("last")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each document without the strings that earlier documents hold.

    Texts are read as UTF-8 bytes.  Every byte covered by a string of 50 bytes
    that also starts in a document with a smaller doc_id goes; strings are
    compared as they are in the input.  All columns but ``text`` stay, and
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``
    (binary, the remaining bytes) follow, replacing columns of these names.  A
    null text is empty; texts under 50 bytes stay whole.  doc_id is unique; a
    row without one has no place in the order and is left out.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[tuple] = []
            for text, ranges in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                data, kept, end, removed, spans = (text or "").encode(), [], 0, 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
                    if first > end or not spans:
                        kept.append(data[end:first])
                        spans += 1
                        end = first
                    removed += max(last - end, 0)
                    end = max(end, last)
                kept.append(data[end:])
                made.append((len(data), removed, spans, b"".join(kept)))
            columns = [pa.array([m[i] for m in made], pa.binary() if i == 3 else pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], names=[*batch.schema.names[:-2], *names])

    sorted_out = store(sort_out_stretches(all_stretches(documents.where(F.col("doc_id").isNotNull()))), "shared-stretches")
    start, strings = F.shiftright("place", 32), F.col("place").bitwiseAND(0xFFFFFFFF)
    whole = sorted_out.where("is_repeat").select("doc_id", start.alias("first"), (start + strings + REPEAT_BYTES - 1).alias("last"))
    shared = sorted_out.where("NOT is_repeat").drop("is_repeat")
    identified = documents.where(F.col("doc_id").isNotNull())
    others = without(identified.withColumn("_source_text", F.col("text")), ["text", *names])
    cut = store(cut_stretches(others, shared), "stretch-bytes")
    crowded = store(crowded_keys(shared), "crowded-keys")
    found = repeated_ranges(cut.join(crowded, "key", "left_anti"))
    if not crowded.isEmpty():
        found = found.unionByName(crowded_ranges(cut.join(crowded, "key", "left_semi")))
    ranges = found.unionByName(whole).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))
    added = [StructField(n, BinaryType() if n == "kept" else LongType()) for n in names]
    return others.join(ranges.hint("merge"), "doc_id", "left").select(*others.columns, "_ranges").mapInArrow(run, StructType([*others.schema.fields[:-1], *added]))


def run_remove_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every document earlier documents hold, and a digest of the rest."""
    (documents,) = read_tables(spark, table_dir, "documents")
    return remove_repeats(documents.select("doc_id", "text")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated strings taken out of their texts; those with nothing else left go.

    A character that loses some of its bytes is dropped whole.  A column
    ``n_chars`` is counted anew; all other columns stay.
    """
    stripped = remove_repeats(documents)
    changed = F.col("n_removed") > 0
    text = F.col("kept").cast("string")
    cleaned = F.when(changed, F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))).otherwise(text)
    filled = stripped.withColumn("text", cleaned).where(~changed | (F.trim("text") != ""))
    return (filled.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else filled).select(*documents.columns)
