"""SentencePiece encoding and decoding with a bounded window."""

from __future__ import annotations

import os
import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from reelstats.llm.batches import add_text_columns
from reelstats.llm.pieces import MEMORY_ENTRIES, SPACE, Vocabulary, read_model, vocabulary
from reelstats.sources import read_tables

MODEL_FILE = "piece_bpe_32k.model"


def default_model_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def stream_ids(words: Vocabulary, text: str) -> list[int]:
    """Ids of the best path through ``text``, committed as soon as they are certain.

    ``back`` holds, for each position in the window, where its last piece
    starts.  A later piece can start at any of the last ``longest`` positions.
    When the paths to all of them pass through one boundary, the pieces before
    it are committed and forgotten, so memory follows the longest piece and not
    the text.
    """
    ids: list[int] = []
    committed, end = 0, 0
    back: dict[int, tuple[int, int, float]] = {0: (0, -1, 0.0)}
    window = words.longest

    def commit(boundary: int) -> None:
        nonlocal committed
        path, at = [], boundary
        while at > committed:
            start, piece, _ = back[at]
            path.append((start, at, piece))
            at = start
        for start, stop, piece in reversed(path):
            ids.extend([piece] if piece >= 0 else [words.byte_ids[b] for b in text[start:stop].encode()])
        committed = boundary

    def settle() -> None:
        alive = {p for p in range(end - window + 1, end + 1) if p in back}
        while len(alive) > 1:
            last = max(alive)
            alive.discard(last)
            alive.add(max(back[last][0], committed))
        boundary = alive.pop()
        if boundary > committed:
            commit(boundary)
            for p in [p for p in back if p < boundary]:
                del back[p]

    matches = words.found.iter(text)
    match = next(matches, None)
    for end in range(1, len(text) + 1):
        single = False
        best: tuple[int, int, float] | None = None
        while match is not None and match[0] == end - 1:
            size, piece = match[1]
            match = next(matches, None)
            single = single or size == 1
            before = back.get(end - size)
            if before is None:
                continue
            if words.by_merges:
                if best is None and words.follows(before[1], piece) and words.follows(-1, piece):
                    best = (end - size, piece, 0.0)
            elif best is None or before[2] + words.scores[piece] > best[2]:
                best = (end - size, piece, before[2] + words.scores[piece])
        if not single:
            before = back.get(end - 1)
            if before is not None and (best is None or before[2] + words.unknown_score > best[2] and not words.by_merges):
                best = (end - 1, -1, before[2] + words.unknown_score)
        if best is not None:
            back[end] = best
        if end % (8 * window) == 0:
            settle()
    commit(len(text))
    return ids


class Codec:
    """Encodes and decodes whole texts, remembering the ids of segments seen before."""

    def __init__(self, model: bytes):
        self.words = vocabulary(model)
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        known, out = self._known, []
        for segment in self.words.segments(text):
            ids = known.get(segment)
            if ids is None:
                if len(known) >= MEMORY_ENTRIES:
                    known.clear()
                ids = np.array(stream_ids(self.words, segment), dtype=np.int32).tobytes()
                if len(segment) <= 64:
                    known[segment] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.words.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.words.prefix and text.startswith(" ") else text


_codecs: dict[bytes, Codec] = {}


def codec(model: bytes) -> Codec:
    if model not in _codecs:
        _codecs[model] = Codec(model)
    return _codecs[model]


def encode_texts(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (the text those ids spell) to every row.

    The ids are those that the model file's own tokenizer gives.  A null text
    gives null in both columns, an empty one no ids and an empty text.  The
    character U+2581 stands for a space in such vocabularies and decodes as one.
    Columns already named like the new ones are replaced.  Repeated rows stay.
    """
    model = read_model(model_path)

    def compute(texts):
        own = codec(model)
        ids = [None if t is None else own.encode(t) for t in texts]
        sizes = np.fromiter((0 if i is None else len(i) for i in ids), np.int64, len(ids))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        values = pa.array(np.concatenate([np.empty(0, np.int32), *[i for i in ids if i is not None]]))
        mask = pa.array([i is None for i in ids], pa.bool_())
        lists = pa.ListArray.from_arrays(pa.array(offsets), values, mask=mask)
        return [lists, pa.array([None if i is None else own.decode(i) for i in ids], pa.string())]

    return add_text_columns(df, text, [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())], compute)


def run_encode_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether decoding them gives back the text."""
    (documents,) = read_tables(spark, table_dir, "documents")
    encoded = encode_texts(documents.select("doc_id", "text"), default_model_path())
    shown = F.replace(F.col("text"), F.lit(SPACE), F.lit(" "))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), (F.col("decoded") == shown).alias("round_trip"))
