"""Encode texts with the merge-type vocabulary of a SentencePiece model, and decode them again.

Such a model merges neighbouring symbols, the best score first, until no merge is left. The result has two useful properties.
It holds the result for each prefix that ends at one of its pieces, so every prefix has one last piece. And it is exactly that
segmentation in which any two neighbours, merged on their own, stay the two pieces they are. So one pass over a text is enough: an
automaton names all pieces that end at a position, the one that is compatible with the last piece of the prefix before it is
this prefix's last piece, and the table of last pieces gives the ids from the end backwards.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from courtline.llm.text_bytes import text_slices

SPACE = "▁"  # stands for a space in pieces
#: Distinct words whose ids, and pairs of pieces whose compatibility, a worker remembers, about 100 MB in all. An executor has
#: several workers. Forgetting costs time, never results.
REMEMBERED = 1 << 19
#: Longer words, such as encoded data, are rarely seen again.
LONGEST_REMEMBERED = 64
#: Documents that are decoded before they are passed on.
DECODED_ROWS = 256


def word_pattern(pieces: Iterable[str]) -> str:
    """A pattern that cuts a text where no piece, and so no merge, can cross: spaces, then characters that may share a piece."""
    group_of: dict[str, set[str]] = {}
    for piece in pieces:
        letters = set(piece.lstrip(SPACE))
        if SPACE in letters:
            return "(?s:.+)"  # pieces may run on over spaces
        if len(piece) > 1:
            joined = letters.union(*(group_of.get(c, ()) for c in letters))
            group_of.update(dict.fromkeys(joined, joined))
    groups = {id(group): "".join(map(re.escape, sorted(group))) for group in group_of.values() if group}
    runs = "|".join(f"[{group}]+" for group in groups.values())
    return f"{SPACE}*(?:{runs}|[^{SPACE}])|{SPACE}+" if runs else f"{SPACE}*[^{SPACE}]|{SPACE}+"


class KnownWords(dict):
    """The ids of words seen lately, as bytes of 32-bit integers; a new word is encoded when it is looked up.

    Once ``REMEMBERED`` / 2 words are here, they replace the ``older`` ones, from where those that are used again come back.
    """

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = np.array(self.encode(word), np.int32).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def piece_library(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


class PieceEncoder:
    """Encodes as the library does with the model at ``path``, which must have merges and pieces for single bytes."""

    def __init__(self, path: str) -> None:
        self.library = piece_library(path)
        size, of = self.library.get_piece_size(), self.library
        self.bytes = [i for i in range(size) if of.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        own = [i for i in range(size) if not (of.is_byte(i) or of.is_control(i) or of.is_unknown(i) or of.is_unused(i))]
        self.ids = {of.id_to_piece(i): i for i in own}
        self.ranks = {of.id_to_piece(i): -of.get_score(i) for i in own}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        if not all(c in self.ids for piece in self.ids for c in piece):
            raise ValueError(f"{path} merges characters that are no pieces themselves")
        self.words = re.compile(word_pattern(self.ids))
        self.known = KnownWords(self.encode_word)
        self.compatible: dict[tuple[str, str], bool] = {}
        self.history: dict[str, list[tuple[float, str, str]] | None] = {"": []}

    def merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that make ``piece``, the best score first, then the leftmost: rank, and the first and last symbol after it.

        None if other merges come before, so that the text of the piece is never this piece.
        """
        if piece not in self.history:
            symbols, ranks, found = list(piece), self.ranks, []
            while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]:
                rank, i = min(pairs)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
                found.append((rank, symbols[0], symbols[-1]))
            self.history[piece] = found if len(symbols) == 1 else None
        return self.history[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merges of the two pieces' joint text leave just these two. ``left`` is empty at the start of a text.

        Both pieces form by their own merges, in order of rank, unless one across their border has its turn before.
        """
        if len(self.compatible) >= REMEMBERED:
            self.compatible.clear()
        ours, theirs = self.merges(left), self.merges(right)
        apart, i, j = theirs is not None, 0, 0
        end, start = left[-1:], right[0]
        while apart and left:
            across = self.ranks.get(end + start, math.inf)
            if i < len(ours) and (j == len(theirs) or ours[i][0] <= theirs[j][0]):
                apart, end, i = ours[i][0] <= across, ours[i][2], i + 1
            elif j < len(theirs):
                apart, start, j = theirs[j][0] < across, theirs[j][1], j + 1
            else:
                apart = across == math.inf
                break
        self.compatible[left, right] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text with which its neighbours never merge."""
        last, compatible = [""], self.compatible
        for at, piece in self.automaton.iter(word):
            while len(last) <= at:
                last.append(word[len(last) - 1])  # a character without a piece
            if len(last) == at + 1:
                before = last[at + 1 - len(piece)]
                apart = compatible.get((before, piece))
                if apart or apart is None and self.stay_apart(before, piece):
                    last.append(piece)
        last += word[len(last) - 1 :]
        ids, at = [], len(word)
        while at:
            piece = last[at]
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[byte] for byte in reversed(piece.encode())]
            at -= len(piece)
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.words.findall(self.library.normalize(text)))), np.int32)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a Python worker; it outlives tasks, so later ones know the words of earlier ones."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each document's text, with the model's end id last.

    ``model`` is the path of a model file on every executor. A null text counts as empty and has the end id only. Rows
    are encoded one by one, so repeated ones return as often as they are there. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        end = np.array([encoder.library.eos_id()], np.int32)
        for batch in batches:
            for rows, _, _ in text_slices(batch):
                found = [part for text in rows["text"].to_pylist() for part in (encoder.encode(text or ""), end)]
                offsets = np.cumsum([0, *map(len, found)])[::2]
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the text that the ids stand for; null ids give a null text.

    A space at the start of a text and U+2581 come back as the model's normalisation leaves them.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_library(model)
        for batch in batches:
            for low in range(0, batch.num_rows, DECODED_ROWS):
                rows = batch.slice(low, DECODED_ROWS)
                texts = [None if ids is None else library.decode(ids.values.to_numpy().tolist()) for ids in rows["ids"]]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")
