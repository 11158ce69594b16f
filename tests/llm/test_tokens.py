import os
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.llm import packing, tokens
from courtline.session import scratch_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", None, "\n\n's ", "a  b　 c", "x" * 50_000, "é à don't <|endoftext|>", "same", "same", " \n \n\n", "漢字 😀"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(encoder, texts):
    raw = [t.encode() for t in texts]
    ids, lengths = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=900), st.integers(0, 900), st.integers(0, 900))
@settings(max_examples=60, deadline=None)
def test_packed_ids_come_back(ids, start, end):
    packed = tokens.pack_ids(np.array(ids, np.uint64))
    assert tokens.unpack_ids(*packed, len(ids)).tolist() == ids
    assert tokens.unpack_ids(*packed, len(ids), start, end).tolist() == ids[start:end]


@pytest.mark.parametrize("name", FILES)
def test_chunks_encode_as_whole_texts_do(name):
    encoder = tokens.ChunkEncoder(tokenizer(name), capacity=500)
    pieces = st.sampled_from(["a", "Word", " ", "  ", "\n", "\t", ".", ",", "'s", "'", "1", "é", "́", "я", " ", "　", "\x1c", "\x85", "漢", "😀", "<|endoftext|>"])

    @given(st.lists(st.lists(pieces, max_size=20).map("".join), min_size=1, max_size=20))
    @settings(max_examples=150, deadline=None)
    def check(texts):
        assert encode(encoder, texts) == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]

    check()


def odd_documents(spark):
    rows = [(i // 2 if i else None, text, "x", i) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, part string, start int").repartition(3)


def test_token_table_round_trip(spark):
    encoder = tokens.ChunkEncoder(tokenizer(FILES[0]))
    path = scratch_path(spark, "tokens")
    tokens.write_token_table(odd_documents(spark), path, tokenizer(FILES[0]), 2)
    found = sorted(tokens.read_documents(spark, path).collect(), key=lambda r: r["start"])
    order = sorted(((i // 2 if i else None, text or "") for i, text in enumerate(ODD)), key=lambda r: (-1 if r[0] is None else r[0], r[1].encode()))
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2] for _, text in order]
    assert [r["doc_id"] for r in found] == [doc_id for doc_id, _ in order]
    assert [r["ids"] for r in found] == expected
    assert [r["start"] for r in found] == np.cumsum([0] + [len(e) for e in expected[:-1]]).tolist()
    assert [r["ids_crc32"] for r in found] == [zlib.crc32(np.array(e, "<u4").tobytes()) for e in expected]


def test_packing_places_every_token_once(spark):
    encoder = tokens.ChunkEncoder(tokenizer(FILES[1]))
    run = packing.token_run(odd_documents(spark), tokenizer(FILES[1]), 1)
    pieces = sorted(packing.cut_pieces(run, 8).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(run, 8, pad_id=0).collect()}
    total = sum(r["length"] for r in pieces)
    assert sorted(whole) == list(range(-(-total // 8))) and {len(ids) for ids in whole.values()} == {8}
    place, texts, current = 0, [], []
    for r in pieces:
        assert r["sequence_id"] * 8 + r["offset"] == place and r["start"] == len(current)
        ids = whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        place, current = place + r["length"], current + ids
        if len(current) == r["doc_tokens"]:
            texts.append((r["doc_id"], current))
            current = []
    expected = [(i // 2 if i else None, encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in enumerate(ODD)]
    assert not current and sorted(texts, key=str) == sorted(expected, key=str)


def test_empty_documents_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert tokens.tokenize_to_table(none, tokenizer(FILES[0])).count() == 0
    assert packing.pack_documents(none, tokenizer(FILES[1])).count() == 0


def test_long_words_with_one_hash_keep_their_own_ids():
    """Two words whose letters follow the Thue-Morse sequence and its complement, which polynomial hashes modulo 2**64 confuse."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[b] for b in bits).encode(), "".join("ba"[b] for b in bits).encode()]
    encoder = tokens.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _ in range(2):
        ids, counts = encoder.encode(np.frombuffer(b"".join(words), np.uint8), np.array([0, 2048, 4096]))
        expected = [encoder.tokenizer.encode(w.decode(), add_special_tokens=False).ids for w in words]
        assert ids.tolist() == expected[0] + expected[1] and counts.tolist() == [len(x) for x in expected]


def test_remembered_chunks_take_little_memory():
    encoder, rounds, words = tokens.ChunkEncoder(tokenizer(FILES[1])), 6, 20_000
    for i in range(rounds + 1):
        text = "".join(f"w{i * words + j}x " for j in range(words)).encode()  # words made up for the test
        encoder.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        if not i:
            tracemalloc.start()  # the first round also fills tables that all encoders share
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 80 * rounds * words
