"""Encoding is compared with the library's own on texts made up for the tests, odd ones among them."""

import os
import random

import pytest
import sentencepiece

from courtline.llm import sentence_pieces
from courtline.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces, word_pattern

ODD = ["", " ", "   ", "a", "  two  spaces ", "tab\tline\r\nend", "▁mark▁", "\x00�", "日本語 \U0001f600\U0001f9ff", "</s> <unk> <0x41>", "²..__.,", " " * 70 + "x", "a" * 3000, "aab " * 20000]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_librarys(model):
    encoder, library, pick = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_file=model), random.Random(5)
    pieces = list(encoder.ids)
    joined = ["".join(pick.choice(pieces) for _ in range(pick.randint(1, 6))) for _ in range(3000)]
    letters = ["".join(pick.choice("theinrsao ▁.,1\n") for _ in range(pick.randint(1, 40))) for _ in range(3000)]
    points = ["".join(chr(pick.choice([pick.randint(1, 0x2FF), pick.randint(0x3000, 0xD7FF), pick.randint(0xE000, 0x1FFFF)])) for _ in range(12)) for _ in range(1000)]
    for text in ODD + joined + letters + points:
        assert encoder.encode(text).tolist() == library.encode(text), repr(text[:80])


def test_words_are_cut_only_where_no_piece_crosses():
    import re

    assert re.findall(word_pattern(["▁", "▁a", "ab", "..", "a", "b", "."]), "▁▁ab..x▁") == ["▁▁ab", "..", "x", "▁"]
    assert re.findall(word_pattern(["a▁b", "a"]), "a▁b c") == ["a▁b c"]


def test_tables_with_nulls_repeats_and_other_columns(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(i, text, "x") for i, text in enumerate(ODD)] + [(None, "no id", "x"), (1, None, None), (1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    found = decode_pieces(encode_pieces(docs, model), model).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    expected = [(i, library.encode(text or "") + [library.eos_id()], library.decode(library.encode(text or ""))) for i, text, _ in rows]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_words_in_use_stay_remembered_and_others_go(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 8)
    encoded = []
    known = sentence_pieces.KnownWords(lambda word: encoded.append(word) or [len(word)])
    for i in range(50):
        assert known["often"] == b"\x05\0\0\0" and known[f"once{i}"]
        assert len(known) + len(known.older) <= 8
    assert encoded.count("often") == 1 and len(encoded) == 51
