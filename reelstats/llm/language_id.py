"""Language identification by cross-parsing against labelled text of each language."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from reelstats.llm.batches import add_text_columns
from reelstats.sources import read_tables

UNDETERMINED = "und"
# What is learned from: this many labelled documents per language, those of at most this many characters first.
SAMPLE_DOCUMENTS = 60
SAMPLE_LENGTH = 2000
# Texts are parsed in windows of this many symbols, and this many characters at a time.
WINDOW = 256
CHUNK_CHARS = 500_000

GAP, OTHER, PAD = 0, 1, 2
Samples = tuple[tuple[str, str], ...]


def language_samples(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Samples:
    """Whole texts of up to ``sample_documents`` documents per language, from rows of (doc_id, text, lang).

    Short documents come first, then those with the smallest hashed ids, so the
    sample is the same in every run.  Rows without a text or language teach nothing.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.col("is_long"), F.xxhash64("doc_id"), "doc_id")
    listed = usable.select("doc_id", "lang", (F.length("text") > SAMPLE_LENGTH).alias("is_long"))
    chosen = listed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_documents)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    rows = usable.where(F.col("doc_id").isin(ids)).select("doc_id", "lang", "text").collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        texts.setdefault(row.lang, []).append(row.text)
    return tuple((lang, "\n".join(found)) for lang, found in sorted(texts.items()))


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Counts the phrases a text needs when each is the longest match in a language's sample.

    Matches get longer with the logarithm of the sample's size, so counts are
    multiplied by it; else languages with larger samples would win.
    """

    def __init__(self, samples: Samples):
        self.languages = [lang for lang, _ in samples]
        lowered = [c.lower()[0] if (c := chr(i)).isalpha() else " " for i in range(0x30000)]
        letters = sorted({c.lower()[0] for _, text in samples for c in text if c.isalpha()})
        numbers = {c: i for i, c in enumerate(letters, PAD + 1)} | {" ": GAP}
        self.symbol = np.array([numbers.get(c, OTHER) for c in lowered], dtype=np.uint16)
        self.width = PAD + 1 + len(letters)
        self.tables = [self._table(text) for _, text in samples]
        self.weights = [math.log(len(text) + 2) for _, text in samples]

    def read(self, text: str) -> np.ndarray:
        """Symbols of ``text``: letters in lower case, and one gap for each run of anything else."""
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
        return self.symbol[np.minimum(codes, len(self.symbol) - 1)]

    def _table(self, text: str) -> np.ndarray:
        """For each state and symbol, twice the next state's offset, plus 1 if a phrase ends before the symbol."""
        symbols = self.read(text)
        moves = suffix_automaton(symbols[(symbols != GAP) | (np.roll(symbols, 1) != GAP)].tolist())
        table = np.empty((len(moves), self.width), dtype=np.int32)
        restart = np.zeros(self.width, dtype=np.int64)
        for symbol, target in moves[0].items():
            restart[symbol] = target
        table[:] = restart * self.width * 2 + 1
        for state, targets in enumerate(moves):
            for symbol, target in targets.items():
                table[state, symbol] = target * self.width * 2
        table[:, PAD] = np.arange(len(moves)) * self.width * 2
        return table.ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Normalised phrases per text and language, and the letters of each text."""
        sizes = np.array([len(t) for t in texts])
        symbols = self.read("".join(texts))
        owner = np.repeat(np.arange(len(texts)), sizes)
        first = np.zeros(len(symbols), dtype=bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        letters = np.bincount(owner[symbols != GAP], minlength=len(texts))
        keep = symbols != GAP
        keep[1:] |= symbols[:-1] != GAP
        keep |= first
        symbols, owner = symbols[keep], owner[keep]
        kept = np.bincount(owner, minlength=len(texts))
        lanes = -(-kept // WINDOW)
        shift = (np.cumsum(lanes) - lanes) * WINDOW - (np.cumsum(kept) - kept)
        grid = np.full(int(lanes.sum()) * WINDOW, PAD, dtype=np.int32)
        grid[np.arange(len(symbols)) + shift[owner]] = symbols
        columns = np.ascontiguousarray(grid.reshape(-1, WINDOW).T)
        lane_owner = np.repeat(np.arange(len(texts)), lanes)
        counts = np.empty((len(texts), len(self.tables)))
        for number, table in enumerate(self.tables):
            state = np.zeros(columns.shape[1], dtype=np.int32)
            ended = np.ones(columns.shape[1], dtype=np.int32)
            for column in columns:
                move = table[state + column]
                ended += move & 1
                state = move >> 1
            counts[:, number] = self.weights[number] * np.bincount(lane_owner, weights=ended, minlength=len(texts))
        return counts, letters

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        start = 0
        while start < len(texts) and self.languages:
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= CHUNK_CHARS):
                size += len(texts[stop] or "")
                stop += 1
            counts, letters = self.phrases([t or "" for t in texts[start:stop]])
            best = counts.argmin(axis=1)
            ordered = np.sort(counts, axis=1)
            for i in np.flatnonzero(letters):
                langs[start + i] = self.languages[best[i]]
                scores[start + i] = 1.0 - ordered[i, 0] / ordered[i, 1] if counts.shape[1] > 1 else 1.0
            start = stop
        return langs, scores


@functools.lru_cache(maxsize=1)
def cross_parser(samples: Samples) -> CrossParser:
    return CrossParser(samples)


def predict_language(df: DataFrame, samples: Samples, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text alone.

    The language that needs the fewest normalised phrases wins; a tie goes to the
    first language name.  ``score`` is the share of phrases that the winner
    saves over the runner-up.  A null text, a text without a letter, and every
    text when no language was learned give ``und`` and 0.  Existing columns of
    these names are replaced.
    """

    def compute(texts):
        langs, scores = cross_parser(samples).predict(texts)
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return add_text_columns(df, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], compute)


def held_out() -> F.Column:
    """True for the fifth of documents that teach nothing, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def run_identify_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four fifths of them."""
    (documents,) = read_tables(spark, table_dir, "documents")
    samples = language_samples(documents.where(~held_out()))
    return predict_language(documents.select("doc_id", held_out().alias("held_out"), "text"), samples).drop("text")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents with a letter, with their language: as labelled in ``lang``, else as predicted.

    What the labelled documents teach decides about the others.  If there are
    none, no language is told, and all documents with a letter stay.
    """
    predicted = predict_language(documents, language_samples(documents))
    kept = predicted.where((F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(r"\p{L}"))
    told = F.coalesce("lang", F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred")))
    return kept.withColumn("lang", told).select(*documents.columns)
