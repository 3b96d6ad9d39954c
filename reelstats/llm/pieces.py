"""SentencePiece vocabularies: their pieces, and which piece may follow which."""

from __future__ import annotations

import re

import ahocorasick
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Remembered answers per process; beyond this many, memory starts afresh.
MEMORY_ENTRIES = 400_000


class Vocabulary:
    """Pieces of a SentencePiece model file, found in a text by an Aho-Corasick automaton.

    A file of the unigram kind scores paths by the sum of piece scores; ties go
    to the longer last piece.  A file of the BPE kind allows a piece after
    another only if merging the two texts by rank gives back these two pieces;
    every prefix then has exactly one path, the one that the merges produce.
    """

    def __init__(self, model: bytes):
        spec = model_format.ModelProto.FromString(model)
        kind = model_format.ModelProto.SentencePiece
        if spec.trainer_spec.model_type not in (model_format.TrainerSpec.UNIGRAM, model_format.TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models can be read")
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is can be read")
        if not spec.trainer_spec.byte_fallback:
            raise ValueError("only models that spell unknown characters as bytes can be read")
        self.by_merges = spec.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        self.texts = [p.piece for p in spec.pieces]
        self.scores = [p.score for p in spec.pieces]
        self.byte_ids = [0] * 256
        self.spelled = [b""] * len(self.texts)
        self.found = ahocorasick.Automaton()
        self.normal: dict[str, int] = {}
        for number, piece in enumerate(spec.pieces):
            if piece.type == kind.BYTE:
                self.byte_ids[int(piece.piece[3:-1], 16)] = number
                self.spelled[number] = bytes([int(piece.piece[3:-1], 16)])
            elif piece.type in (kind.NORMAL, kind.USER_DEFINED):
                self.normal[piece.piece] = number
                self.spelled[number] = piece.piece.replace(SPACE, " ").encode()
                self.found.add_word(piece.piece, (len(piece.piece), number))
        self.found.make_automaton()
        self.longest = max(map(len, self.normal), default=1)
        self.unknown_score = min((self.scores[n] for n in self.normal.values()), default=0.0) - UNKNOWN_PENALTY
        self._follows: dict[tuple[int, int], bool] = {}
        inside = any(SPACE in p.lstrip(SPACE) for p in self.normal)
        lines = any("\n" in p and p != "\n" for p in self.normal)
        # No piece crosses these cuts, so every path meets there.
        self._cut = None if inside or lines else re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def segments(self, text: str) -> list[str]:
        """The text as the pieces see it, cut where no piece of the vocabulary can cross."""
        if not text:
            return []
        seen = self.prefix + text.replace(" ", SPACE)
        return self._cut.findall(seen) if self._cut else [seen]

    def merged(self, text: str) -> list[str]:
        """Merge characters by rank, best pair first, ties to the left."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.scores[n], i) for i in range(len(parts) - 1) if (n := self.normal.get(parts[i] + parts[i + 1])) is not None]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` apart from the piece ``before`` it (-1: nothing before)."""
        known = self._follows.get((before, piece))
        if known is None:
            if len(self._follows) >= 4 * MEMORY_ENTRIES:
                self._follows.clear()
            both = [self.texts[n] for n in (before, piece) if n >= 0]
            known = self._follows[before, piece] = self.merged("".join(both)) == both
        return known


_loaded: dict[bytes, Vocabulary] = {}


def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's content, built once in each process."""
    if model not in _loaded:
        _loaded[model] = Vocabulary(model)
    return _loaded[model]


def read_model(path: str) -> bytes:
    """A model file's content; it is small and travels to the tasks with the code."""
    with open(path, "rb") as file:
        return file.read()
