"""Token counts without token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField

from reelstats.llm.batches import add_text_columns
from reelstats.llm.pieces import MEMORY_ENTRIES, Vocabulary, read_model, vocabulary
from reelstats.llm.sentencepiece_codec import default_model_path
from reelstats.sources import read_tables


def count_pieces(words: Vocabulary, text: str) -> int:
    """Number of pieces on the best path through ``text``.

    The automaton lists the pieces that end at each position, longest first.
    Each position keeps only its best score, the last piece and the number of
    pieces, for as many positions as the longest piece has characters.  A later
    candidate must be better, not equal, to win.
    """
    ring = words.longest + 1
    scores: list[float | None] = [None] * ring
    lasts, counts = [-1] * ring, [0] * ring
    scores[0] = 0.0
    by_merges, follows, piece_scores = words.by_merges, words.follows, words.scores
    matches = words.found.iter(text)
    match = next(matches, None)
    for end in range(1, len(text) + 1):
        best, last, count, single = None, -1, 0, False
        while match is not None and match[0] == end - 1:
            size, piece = match[1]
            match = next(matches, None)
            single = single or size == 1
            at = (end - size) % ring
            before = scores[at]
            if before is None:
                continue
            if by_merges:
                if best is None and follows(lasts[at], piece) and follows(-1, piece):
                    best, last, count = 0.0, piece, counts[at] + 1
            elif best is None or before + piece_scores[piece] > best:
                best, last, count = before + piece_scores[piece], piece, counts[at] + 1
        at = (end - 1) % ring
        if not single and scores[at] is not None and (best is None or not by_merges and scores[at] + words.unknown_score > best):
            best, last, count = scores[at] + words.unknown_score, -1, counts[at] + len(text[end - 1].encode())
        scores[end % ring], lasts[end % ring], counts[end % ring] = best, last, count
    return counts[len(text) % ring]


_known: dict[bytes, dict[str, int]] = {}


def count_tokens(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens that the model's tokenizer makes of each text.

    A null text gives null, an empty one 0.  A column already named
    ``n_tokens`` is replaced.  Repeated rows stay.
    """
    model = read_model(model_path)

    def compute(texts):
        words, known = vocabulary(model), _known.setdefault(model, {})

        def count(text: str) -> int:
            total = 0
            for segment in words.segments(text):
                pieces = known.get(segment)
                if pieces is None:
                    if len(known) >= MEMORY_ENTRIES:
                        known.clear()
                    pieces = count_pieces(words, segment)
                    if len(segment) <= 64:
                        known[segment] = pieces
                total += pieces
            return total

        return [pa.array([None if t is None else count(t) for t in texts], pa.int64())]

    return add_text_columns(df, text, [StructField("n_tokens", LongType())], compute)


def run_count_document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    (documents,) = read_tables(spark, table_dir, "documents")
    return count_tokens(documents.select("doc_id", "text"), default_model_path()).select("doc_id", "n_tokens")
