"""Web archives: writing captures, reading them back, and merging their sorted indexes."""

from __future__ import annotations

import base64
import bisect
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.iterative import cut_lineage
from reelstats.sources import read_tables
from reelstats.sources.tables import work_dir

# The least payload for which an equal later capture is stored as a revisit.
REVISIT_BYTES = 0
# Records in one archive file, which a task reads whole.
ARCHIVE_RECORDS = 4000
# Index keys looked at to choose the borders between merge tasks.
SAMPLED_KEYS = 4000

ENTRY = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long, length long"
ENTRY_FIELDS = [tuple(field.split()) for field in ENTRY.split(", ")]
ENTRY_STRUCT = "struct<" + ",".join(f"{name}:{kind}" for name, kind in ENTRY_FIELDS) + ">"
ENTRY_LIST = pa.list_(pa.struct([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in ENTRY_FIELDS]))
ORDERED_BY = 3  # url_key, captured_at, page_id


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, from four groups of 40 bits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """The URL with its host turned round (``com,example)/path``), so that a site's pages sort together."""
    plain = F.lower(F.regexp_replace(url, r"^[A-Za-z][\w+.-]*://(www\d*\.)?", ""))
    host = F.regexp_extract(plain, r"^([^/?#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(plain, F.length(host) + 1, F.length(plain)))


def capture_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """One WARC record per page as text: the first of equal payloads in full, the others as revisits of it."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    dated = F.col("captured_at") if "captured_at" in pages.columns else F.timestamp_seconds(F.col("page_id"))
    url = F.regexp_replace(F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), "\r", "%0D"), "\n", "%0A")
    captures = pages.select("page_id", url.alias("url"), F.date_format(dated, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"), payload.alias("payload"), base32_sha1(F.encode(payload, "UTF-8")).alias("digest"))
    firsts = captures.select("digest", "page_id").groupBy("digest").agg(F.min("page_id").alias("first_id"))
    size = F.octet_length("payload")
    again = (F.col("page_id") != F.col("first_id")) & (size >= revisit_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:capture:"), F.col("page_id"), F.lit(">\r\nWARC-Date: "), F.coalesce("captured_at", F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nX-URL-Key: "), url_key(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: <urn:capture:"), F.col("first_id"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(http) + F.when(again, 0).otherwise(size),
        F.lit("\r\n\r\n"),
    )
    return captures.join(firsts, "digest").select(F.concat(header, block).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write captures as gzip-compressed WARC 1.1 files into a new folder.

    Every record ends with two line ends, as the format asks.  A capture
    without a ``captured_at`` column is dated by its id, which keeps the order.
    """
    writer = capture_records(pages).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Headers, block, offset and length of each record; the stated length frames it, never its content."""
    at = 0
    while (start := archive.find(b"WARC/", at)) >= 0:
        body = archive.index(b"\r\n\r\n", start) + 4
        lines = archive[start:body].decode("utf-8").split("\r\n")[1:-2]
        headers = dict(line.split(": ", 1) for line in lines)
        at = body + int(headers["Content-Length"])
        yield headers, archive[body:at], start, at - start
        at += 4


def capture_entry(archive: str, record: tuple[dict[str, str], bytes, int, int]) -> tuple:
    """The index entry of one record; digest and size of a stored payload are taken from the payload itself."""
    headers, block, offset, length = record
    number = lambda name: int(headers[name].rpartition(":")[2][:-1]) if name in headers else None
    http, _, payload = block.partition(b"\r\n\r\n")
    if headers["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size, digest = int(http.rpartition(b"Content-Length: ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return (headers["X-URL-Key"], headers["WARC-Date"], number("WARC-Record-ID"), size, digest, headers["WARC-Type"], number("WARC-Refers-To"), archive, offset, length)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A sorted run of index entries for each archive: one row per archive, with its entries in order."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in ENTRY_FIELDS]
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                entries = sorted(capture_entry(path, r) for r in read_records(zlib.decompress(content, 31)))
                yield pa.RecordBatch.from_pydict({"archive": [path], "entries": pa.array([[dict(zip(names, e)) for e in entries]], ENTRY_LIST)})

    return cut_lineage(files.mapInArrow(run, f"archive string, entries array<{ENTRY_STRUCT}>"))


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each entry taken costs one match per level of the tree.

    ``losers[n]`` is the run that lost the match at node n; ``losers[0]`` holds
    the overall winner.  An exhausted run loses every match.
    """
    sources = [iter(run) for run in runs]
    count = len(sources)
    heads = [next(source, None) for source in sources]
    if not count:
        return

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a][:ORDERED_BY], a) < (heads[b][:ORDERED_BY], b)

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    losers[0] = winners[1]
    while heads[losers[0]] is not None:
        best = losers[0]
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
        losers[0] = best


def merge_indexes(runs: DataFrame) -> DataFrame:
    """Merge the sorted runs of all archives into capture histories.

    The key space is cut into as many ranges as the session has shuffle
    partitions, at borders taken from a bounded sample of entries.  Borders are
    whole sort keys, so one URL with very many captures is cut as well.  Each
    run sends each range one sorted slice, and one task merges the slices of a
    range.  ``section`` numbers the ranges and ``place`` the entries in them:
    ordered by both, the result is the global index by URL key and time.
    """
    spark = runs.sparkSession
    entries = runs.select(F.explode("entries").alias("e")).select("e.url_key", "e.captured_at", "e.page_id")
    sample = sorted(tuple(r)[1:] for r in entries.select(F.xxhash64("page_id", "url_key").alias("h"), "*").orderBy("h").limit(SAMPLED_KEYS).collect())
    sections = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted({sample[len(sample) * n // sections] for n in range(1, sections)}) if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, own in zip(batch["archive"].to_pylist(), batch["entries"].to_pylist()):
                slices: dict[int, list] = {}
                for entry in own:
                    slices.setdefault(bisect.bisect_right(borders, tuple(entry.values())[:ORDERED_BY]), []).append(entry)
                if slices:
                    made = {"section": pa.array(slices, pa.int32()), "archive": [archive] * len(slices), "entries": pa.array(list(slices.values()), ENTRY_LIST)}
                    yield pa.RecordBatch.from_pydict(made)

    def merge(slices: pd.DataFrame) -> pd.DataFrame:
        own = slices.sort_values("archive")
        merged = merge_runs([(tuple(e.values()) for e in entries) for entries in own["entries"]])
        made = pd.DataFrame(list(merged), columns=[name for name, _ in ENTRY_FIELDS])
        made["refers_to"] = made["refers_to"].astype("Int64")
        return made.assign(section=slices["section"].iloc[0], place=range(len(made)))

    sliced = runs.mapInArrow(cut, f"section int, archive string, entries array<{ENTRY_STRUCT}>")
    return sliced.groupBy("section").applyInPandas(merge, f"{ENTRY}, section int, place long")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages of (page_id, url, html) to archives in ``folder``, read them back and return the merged index.

    A null page is an empty one, a null URL an empty one.  Equal payloads are
    stored once, by the smallest page_id.  No pages give no entries.  Other
    columns are ignored.
    """
    write_archives(pages, folder)
    return merge_indexes(index_archives(pages.sparkSession, folder))


def run_archive_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive every page in a new shared folder and report how each was stored."""
    (pages,) = read_tables(spark, table_dir, "pages")
    index = archive_pages(pages, work_dir(spark, "archives"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "section", "place")
