"""Remove passages that repeat across documents, found through content-defined chunks of lines.

Texts are set in short lines: one ends after a sentence, and a long one at words that its own content picks, so that line breaks and
other white space don't matter. A rolling hash over the hashes of two lines decides which line ends may bound a chunk. What bounds
a chunk thus lies within a few words of it, so two documents that share a passage share its inner chunks, whatever surrounds it.

Only hashes and positions of chunks are exchanged to find where each chunk comes first. The texts of the two places are then
compared byte by byte, also beyond the chunk, and only what is equal goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.key_filter import key_filter, may_contain
from courtline.llm.text_bytes import SMALL_SLICE_BYTES, mix, range_hashes, text_slices
from courtline.session import write_through

#: A shorter match stays where it is: short phrases repeat by chance.
LEAST_WORDS = 25
#: No line has more words. Of so many lines in a row, at least one ends where a chunk may.
LINE_WORDS, BOUND_LINES = 5, 4
#: A chunk ends at the first bound after so many words.
CHUNK_WORDS = 10
#: Bytes around a chunk that are compared too. Where texts agree for longer, they share a further chunk.
MARGIN = 200

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STOP = np.isin(np.arange(256), list(b".!?"))


class Chunks(NamedTuple):
    """Chunks of some texts: the text each is in, where it starts and ends there, its hash, and the last chunk before it in the same text with that hash, or -1.

    Places in a text are counted with one space before the first word, between words, and after the last one.
    """

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    before: np.ndarray


def _least_of_any(values: np.ndarray, width: int) -> np.ndarray:
    """Whether each value is the least of any ``width`` values in a row. At either end, fewer may do."""
    edge = np.full(width - 1, np.iinfo(np.uint64).max)
    padded = np.concatenate([edge, values, edge])
    least = reduce(np.minimum, (padded[i : i + len(values) + width - 1] for i in range(width)))
    return values == reduce(np.maximum, (least[i : i + len(values)] for i in range(width)))


def find_chunks(data: np.ndarray, offsets: np.ndarray) -> Chunks:
    """All chunks of the texts that lie in ``data`` at ``offsets``."""
    visible, edge = ~_SPACE[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(visible & (edge[:-1] | np.append(True, ~visible[:-1])[: len(data)]))
    ends = np.flatnonzero(visible & (edge[1:] | np.append(~visible[1:], True)[: len(data)])) + 1
    if not len(starts):
        return Chunks(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.int64)))
    words, doc = range_hashes(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1
    last = np.append(doc[1:] != doc[:-1], True)
    closes = np.flatnonzero(_least_of_any(np.where(last | _STOP[data[ends - 1]], np.uint64(0), words), LINE_WORDS))

    lines = range_hashes(words, np.append(0, closes[:-1] + 1), closes + 1)
    with np.errstate(over="ignore"):
        rolling = mix(np.append(np.uint64(0), lines[:-1]) * np.uint64(31) + lines)
    bounds = closes[_least_of_any(np.where(last[closes], np.uint64(0), rolling), BOUND_LINES)] + 1

    first = np.append(0, bounds[:-1])
    stop = bounds[np.minimum(np.searchsorted(bounds, first + CHUNK_WORDS), len(bounds) - 1)]
    text_end = np.searchsorted(doc, doc[first], "right")
    stop = np.minimum(stop, text_end)
    long = stop - first >= CHUNK_WORDS
    first, stop = first[long], stop[long]
    hashes, of = range_hashes(words, first, stop), doc[first]
    order, before = np.lexsort((hashes, of)), np.full(len(first), -1)
    again = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (of[order[1:]] == of[order[:-1]]))
    before[order[again + 1]] = order[again]
    place = np.append(0, np.cumsum(ends - starts + 1))
    opens = place[np.searchsorted(doc, of)] - 1
    return Chunks(of, place[first] - opens, place[stop] - 1 - opens, hashes, before)


def _repeated_hashes(docs: DataFrame) -> DataFrame:
    """The hashes of chunks that two texts or more have."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, limit=SMALL_SLICE_BYTES):
                chunks = find_chunks(data, offsets)
                found, counts = np.unique(chunks.hash[chunks.before < 0].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.astype(np.int64))], ["hash", "n"])

    counts = docs.select("text").mapInArrow(hashes, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    return counts.where("n > 1").select("hash")


def _occurrences(docs: DataFrame) -> DataFrame:
    """The first place in each text of every chunk that others may have, and all further places in it.

    For the latter, ``shift`` is the distance to the place before; for the former it is null.
    """
    table = docs.sparkSession.sparkContext.broadcast(key_filter(_repeated_hashes(docs)))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=SMALL_SLICE_BYTES):
                chunks = find_chunks(data, offsets)
                again = chunks.before >= 0
                shift = np.where(again, chunks.start - chunks.start[chunks.before], 0) if len(again) else chunks.start
                kept = again | may_contain(table.value, chunks.hash)
                doc, starts, ends, hashes, _ = (x[kept] for x in chunks)
                of = pa.array(doc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), rows.column("doc_id").take(of), rows.column("key").take(of), pa.array(starts), pa.array(ends), pa.array(shift[kept], mask=~again[kept])],
                    ["hash", "doc_id", "key", "start", "end", "shift"],
                )

    schema = "hash bigint, doc_id bigint, key bigint, start bigint, end bigint, shift bigint"
    return write_through(docs.mapInArrow(occurrences, schema), "repeated-chunks")


def _matches(found: DataFrame) -> DataFrame:
    """Ranges of each text (key) that seem equal to an earlier text, or place in the same text, ``shift`` bytes before."""
    own = found.where("shift IS NOT NULL").select("key", F.col("key").alias("first_key"), "shift", "start", "end")
    found = found.where("shift IS NULL")
    firsts = found.groupBy("hash").agg(F.min(F.struct("doc_id", "key", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    others = found.join(firsts, "hash").where("key <> first.key").select("key", F.col("first.key").alias("first_key"), F.expr("start - first.start").alias("shift"), "start", "end")
    ranges = own.unionByName(others).groupBy("key", "first_key", "shift").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return write_through(ranges, "passage-matches")


def _having(docs: DataFrame, keys: DataFrame, key: str, match: bool = True) -> DataFrame:
    """The rows of ``docs`` whose ``key`` may be among ``keys``, or the others."""
    table = docs.sparkSession.sparkContext.broadcast(key_filter(keys))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(table.value, batch[key].to_numpy()) == match))

    return docs.mapInArrow(select, docs.schema)


def _with_earlier_bytes(matches: DataFrame, docs: DataFrame) -> DataFrame:
    """All matches of each text, with the bytes of the earlier text, from ``low`` on; a match in the same text needs none."""
    others = matches.where("key <> first_key").withColumn("low", F.greatest(F.lit(0), F.expr(f"start - shift - {MARGIN}")))
    texts = _having(docs, others.select("first_key"), "key").dropDuplicates(["key"])
    texts = texts.select(F.col("key").alias("first_key"), F.regexp_replace(F.concat(F.lit(" "), "text", F.lit(" ")), r"[\x20\x09-\x0D]+", " ").cast("binary").alias("whole"))
    size = f"cast(end - shift + {MARGIN} - low AS int)"
    others = others.join(texts, "first_key").withColumn("earlier", F.expr(f"substring(whole, cast(low + 1 AS int), {size})"))
    own = matches.where("key = first_key").withColumns({"low": F.lit(0).cast("bigint"), "earlier": F.lit(None).cast("binary")})
    match = F.struct("start", "end", "shift", "low", "earlier")
    return own.select("key", match.alias("match")).union(others.select("key", match.alias("match"))).groupBy("key").agg(F.collect_list("match").alias("matches"))


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier place in the same one, has too.

    Documents are ordered by ``doc_id``, null first. The first occurrence of a passage stays; a later one goes if at least
    ``least_words`` words match. All columns and rows of ``docs`` return, with the new text, and with ``removed_passages`` and
    ``removed_bytes``. A document may lose its whole text. Rows equal in doc_id and text are the same document
    and are treated alike. A null text stays null.
    """
    names, key = docs.columns, "key"
    while key.lower() in map(str.lower, names):
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(key).alias("key"), "text")
    matches = _matches(_occurrences(texts))
    cuts = _with_earlier_bytes(matches, texts.select("key", "text")).select(F.col("key").alias(key), F.col("matches").alias(f"{key}_matches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_without_matches(text.as_py(), found, least_words) for text, found in zip(batch["text"], batch[f"{key}_matches"], strict=True)]
            columns = {name: batch[name] for name in names}
            columns |= {"text": pa.array([k[0] for k in kept], pa.string()), "removed_passages": pa.array([k[1] for k in kept], pa.int32()), "removed_bytes": pa.array([k[2] for k in kept], pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    # Only documents that may have a match are shuffled to meet it.
    keys = matches.select("key")
    untouched = _having(keyed, keys, key, match=False).drop(key).withColumns({"removed_passages": F.lit(0), "removed_bytes": F.lit(0).cast("bigint")})
    joined = _having(keyed, keys, key).join(cuts, key, "left")
    return untouched.unionByName(joined.mapInArrow(cut, untouched.schema))


def _equal_words(own: np.ndarray, earlier: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Where two stretches of bytes have the same whole words, for at least ``least`` bytes."""
    equal = own == earlier
    steps = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    spaces, found = np.flatnonzero(equal & (own == 0x20)), []
    for a, b in steps.reshape(-1, 2)[np.diff(steps)[::2] > least].tolist():
        low, high = np.searchsorted(spaces, (a, b)).tolist()
        if high - low > 1 and spaces[high - 1] - spaces[low] > least:
            found.append((int(spaces[low]) + 1, int(spaces[high - 1])))
    return found


def _without_matches(text: str | None, matches: pa.ListScalar, least_words: int) -> tuple[str | None, int, int]:
    """The text without what equals an earlier text, how many passages that were, and their bytes."""
    if text is None or not matches.is_valid:
        return text, 0, 0
    raw = f" {text} ".encode()
    space = _SPACE[np.frombuffer(raw, np.uint8)]
    places = np.flatnonzero(~space | np.append(True, ~space[:-1]))
    data, equal = np.where(space, np.uint8(0x20), np.frombuffer(raw, np.uint8))[places], []
    for match in matches.as_py():
        shift, earlier, low = match["shift"], data, 0
        if match["earlier"] is not None:
            earlier, low = np.frombuffer(match["earlier"], np.uint8), match["low"]
        a = max(0, low + shift, match["start"] - MARGIN)
        b = min(len(data), low + shift + len(earlier), match["end"] + MARGIN)
        found = [(int(places[a + x]), int(places[a + y])) for x, y in _equal_words(data[a:b], earlier[a - shift - low : b - shift - low], 2 * least_words - 1)]
        equal += [(x, y) for x, y in found if len(raw[x:y].split()) >= least_words]
    merged: list[list[int]] = []
    for a, b in sorted(equal):
        if merged and (a <= merged[-1][1] or not raw[merged[-1][1] : a].strip()):
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    if not merged:
        return text, 0, 0
    edges = [0, *(x for cut in merged for x in cut), len(raw)]
    kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept.decode().strip(), len(merged), sum(b - a for a, b in merged)
