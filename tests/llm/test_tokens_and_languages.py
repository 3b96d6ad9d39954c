"""Tokenization against the tokenizer's own library, and language identification on held-out text."""

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from reelstats.llm.language_id import UNDETERMINED, keep_identified, language_samples, predict_language
from reelstats.llm.pieces import read_model
from reelstats.llm.sentencepiece_codec import Codec, default_model_path, encode_texts
from reelstats.llm.token_counts import count_pieces, count_tokens

ODD = ["", " ", "  a  b ﬁ\t\n c ", "a" * 3000, "日本語 🎉🎉", "aaa    bbb        ccc", "\n\n y\n  z", "é" * 700]


def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choices("ab the\n é日<>(){}=  \t0123", k=60)) for _ in range(500)]


@pytest.mark.parametrize("unigram", [False, True])
def test_ids_and_counts_equal_the_library(unigram):
    model = read_model(default_model_path())
    if unigram:
        spec = model_format.ModelProto.FromString(model)
        spec.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
        model = spec.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), Codec(model)
    for text in texts():
        if unigram and len(text) > 100:
            continue  # the library adds scores in single precision, which rounds in long texts
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == text
        assert sum(count_pieces(own.words, s) for s in own.words.segments(text)) == len(ids)


def test_encoded_rows_keep_their_columns(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "a b", None), (3, "a b", None)], "doc_id long, text string, N_tokens int")
    rows = encode_texts(df, default_model_path()).collect()
    assert [(r.doc_id, r.decoded) for r in rows] == [(1, None), (2, ""), (3, "a b"), (3, "a b")]
    assert [r.n_tokens for r in count_tokens(df, default_model_path()).collect()] == [None, 0, 2, 2]
    assert encode_texts(df.limit(0), default_model_path()).count() == 0


def test_languages_of_held_out_text(spark):
    # Made up for the test.
    rng = random.Random(2)
    words = {"xx": ["tion", "the", "ing", "er"], "yy": ["keit", "sch", "und", "ß"], "zz": ["que", "eau", "é", "oi"]}
    text = lambda lang, n: " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(n))
    labelled = spark.createDataFrame([(i, text(lang, 60), lang) for i, lang in enumerate(list(words) * 20)] + [(900, None, "xx"), (901, "a", None)], "doc_id long, text string, lang string")
    samples = language_samples(labelled)
    asked = [(i, text(lang, n), lang) for i, (lang, n) in enumerate([(lang, n) for lang in words for n in (4, 50, 3000)])]
    asked += [(100, None, UNDETERMINED), (101, "", UNDETERMINED), (102, "12 $%&", UNDETERMINED)]
    found = predict_language(spark.createDataFrame(asked, "doc_id long, text string, score string"), samples).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in asked}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = predict_language(labelled, language_samples(labelled.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {UNDETERMINED}


def test_documents_stay_when_no_language_is_labelled(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, "12 $%&", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_identified(df).collect()} == {1, 4}
