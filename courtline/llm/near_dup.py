"""Find near-duplicate documents by weighted MinHash over word shingles.

A shingle is a run of five words; its weight is how often the document has it times the mean inverse document frequency
of its words. Improved consistent weighted sampling draws samples that two documents share with a probability equal to
their weighted Jaccard similarity. Documents that share all samples of a band meet in a bucket. There each is compared
with the bucket's leader, the document that most others resemble, which settles buckets of one group of copies.

Where a bucket still holds several classes, its texts are dealt out by their rarest shingles, so many of each text that two
near texts must share one. In such a part, texts are compared only with those of other classes. The number of comparing
texts grows until every part has one class or all its pairs of classes are compared, so no near pair of a bucket is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.key_filter import key_filter, may_contain
from courtline.llm.text_bytes import SMALL_SLICE_BYTES, mix, range_hashes, text_slices
from courtline.session import write_through

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents of similarity s share a bucket with probability 1 - (1 - s**BAND_SAMPLES)**BANDS: 0.9992 at 0.8.
BANDS, BAND_SAMPLES = 10, 3
#: Texts of a part that are compared with its others at first, and by how much their number grows from round to round.
LEADERS, GROWTH = 8, 8
#: Words share this many counters of document frequency, so the table of weights has a fixed size.
WORD_SLOTS = 1 << 18
#: Shingles share this many counters, which only order them: the fuller they are, the larger are the parts.
SHINGLE_SLOTS = 1 << 20

#: The sizes of a text, one for each measure of similarity.
SIZES = ("n_shingles", "total_weight")

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of the sampling scheme, to be picked by hash: r and ln c of gamma(2, 1), and uniform b."""
    random = np.random.default_rng(7)
    return random.gamma(2, 1, 1 << 16), np.log(random.gamma(2, 1, 1 << 16)), random.random(1 << 16)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, in lower case, and the text it is in."""
    visible = ~_SPACE[data]
    opens, closes = visible.copy(), np.append(~visible, True)[1:] & visible
    opens[1:] &= ~visible[:-1]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[inner] = visible[inner]
    closes[inner - 1] = visible[inner - 1]
    starts = np.flatnonzero(opens)
    return range_hashes(_LOWER[data], starts, np.flatnonzero(closes) + 1), np.searchsorted(offsets, starts, "right") - 1


def _shingles(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes, weights and the text, texts in order. A shorter text is one shingle."""
    words, doc = _words(data, offsets)
    counts = np.bincount(doc, minlength=len(offsets) - 1)
    ends = np.cumsum(counts)
    starts = np.flatnonzero((np.arange(len(words)) + SHINGLE_WORDS <= ends[doc]) | (np.arange(len(words)) == (ends - counts)[doc]))
    stops = np.minimum(starts + SHINGLE_WORDS, ends[doc[starts]])
    sums = np.append(0, np.cumsum(idf[(words % np.uint64(WORD_SLOTS)).astype(np.int64)]))
    hashes, owner = range_hashes(words, starts, stops), doc[starts]
    with np.errstate(over="ignore"):
        codes, _ = pd.factorize(hashes + mix(owner.astype(np.uint64)))
    times = np.bincount(codes)
    first = np.empty(len(times), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return hashes[first], times * ((sums[stops] - sums[starts]) / np.maximum(1, stops - starts))[first], owner[first]


def _word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word slot, between 0.5 (in every document) and 1 (in one)."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_SLOTS + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch, limit=SMALL_SLICE_BYTES):
                words, doc = _words(data, offsets)
                slots = (words % np.uint64(WORD_SLOTS)).astype(np.int64)
                counts[:-1] += np.bincount(pd.unique(doc * WORD_SLOTS + slots) % WORD_SLOTS, minlength=WORD_SLOTS)
                counts[-1] += len(offsets) - 1
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    found = docs.select("text").mapInArrow(frequencies, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(WORD_SLOTS + 1)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    total = max(2.0, counts[-1])
    return 0.5 + 0.5 * np.log(np.maximum(1, total / counts[:-1])) / math.log(total)


def _signatures(docs: DataFrame, weights) -> DataFrame:
    """doc_id, text_key and the bucket of each band, none for a text without words."""
    r_of, log_c_of, b_of = _draws()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=SMALL_SLICE_BYTES):
                hashes, weight, doc = _shingles(data, offsets, weights.value)
                firsts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else np.zeros(0, np.int64)
                log_weight, bands = np.log(weight), []
                for band in range(BANDS):
                    key = np.full(len(firsts), band, np.uint64)
                    for sample in range(BAND_SAMPLES):
                        with np.errstate(over="ignore"):
                            draw = mix(hashes + np.uint64((band * BAND_SAMPLES + sample + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
                        r, b = r_of[draw & np.uint64(0xFFFF)], b_of[draw >> np.uint64(16) & np.uint64(0xFFFF)]
                        level = np.floor(log_weight / r + b)
                        rank = log_c_of[draw >> np.uint64(32) & np.uint64(0xFFFF)] - r * (level - b + 1)
                        # The least rank stands for its shingle and level: no other pair has the same.
                        if len(firsts):
                            key = mix(key ^ np.minimum.reduceat(rank, firsts).view(np.uint64))
                    bands.append(key.view(np.int64))
                ends = np.cumsum(np.isin(np.arange(len(offsets) - 1), doc[firsts])) * BANDS
                buckets = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.stack(bands, 1).ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_key"), buckets], ["doc_id", "text_key", "buckets"])

    return write_through(docs.mapInArrow(sign, "doc_id bigint, text_key bigint, buckets array<bigint>"), "signatures")


def _features(docs: DataFrame, keys: DataFrame, weights) -> DataFrame:
    """Shingles and weights, in order of shingle, of the texts that have a partner to be compared with."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(keys))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(wanted.value, batch["text_key"].to_numpy())))
            for rows, data, offsets in text_slices(batch, limit=SMALL_SLICE_BYTES):
                hashes, weight, doc = _shingles(data, offsets, weights.value)
                order = np.lexsort((hashes, doc))
                edges = np.searchsorted(doc[order], np.arange(len(offsets)))
                parts = [[x[order][a:z].tobytes() for a, z in zip(edges[:-1], edges[1:], strict=True)] for x in (hashes, weight.astype(np.float32))]
                totals = [np.bincount(doc, minlength=len(rows)).astype(np.float64), np.bincount(doc, weight, len(rows))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("text_key"), *(pa.array(p, pa.binary()) for p in parts), *map(pa.array, totals)],
                    ["text_key", "shingles", "weights", "n_shingles", "total_weight"],
                )

    found = docs.select("text_key", "text").mapInArrow(features, "text_key bigint, shingles binary, weights binary, n_shingles double, total_weight double")
    return write_through(found.dropDuplicates(["text_key"]), "shingles")


def similarities(a: np.ndarray, weights_a: np.ndarray, b: np.ndarray, weights_b: np.ndarray) -> tuple[float, float]:
    """Weighted and plain Jaccard similarity of two sets of shingles, each in order."""
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = b[at] == a
    shared = float(np.minimum(weights_a[both], weights_b[at[both]]).sum(dtype=np.float64))
    total = float(weights_a.sum(dtype=np.float64) + weights_b.sum(dtype=np.float64)) - shared
    return shared / total, float(both.sum() / (len(a) + len(b) - both.sum()))


def _linked(pairs: DataFrame, features: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of texts that are as similar as asked for, by the weighted or the plain measure."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.frombuffer(x.as_buffer(), kind) for x in batch[c]] for c, kind in (("sa", np.uint64), ("wa", np.float32), ("sb", np.uint64), ("wb", np.float32))]
            near = [max(similarities(*x)) >= similarity for x in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    of = lambda end: features.select(F.col("text_key").alias(end), F.col("shingles").alias(f"s{end}"), F.col("weights").alias(f"w{end}"))
    return write_through(pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(compare, "a bigint, b bigint"), "near-pairs")


def _may_be_near(similarity: float) -> Column:
    """False if text and leader differ so much in size that neither measure can reach ``similarity``."""
    ratio = lambda size: F.least(size, f"leader_{size}") / F.greatest(size, f"leader_{size}")
    return F.greatest(ratio("n_shingles"), ratio("total_weight")) >= similarity - 1e-4


def _may_share_enough(similarity: float) -> Column:
    """False if what text and leader have left from the part's shingle on is too little for either measure to reach ``similarity``.

    Near texts pass in the part of the rarest shingle that both have.
    """

    def most(size: str) -> Column:
        shared = F.least(f"{size}_left", f"leader_{size}_left")
        return shared / (F.col(size) + F.col(f"leader_{size}") - shared)

    return F.greatest(*map(most, SIZES)) >= similarity - 1e-4


def _rarest_shingles(features: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(part, a, first, sizes, sizes left): the rarest shingles of ``texts`` that another text may have among its rarest too.

    Two texts as similar as asked for share at least one. Both take their shingles in the same order, and those that a text
    leaves out have less than the share of its number and weight that a near text must have. A larger text must share
    even more of the smaller one, so the rarest shingle of both is among those that the smaller one has marked ``first``.
    What is left of a text from a shingle on, in that order, is all it can share with a text that has none of its rarer ones.
    """
    context, least = features.sparkSession.sparkContext, similarity - 1e-4
    of_smaller = 2 * least / (1 + least)
    wanted = context.broadcast(key_filter(texts))

    def chosen(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(may_contain(wanted.value, batch["text_key"].to_numpy())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SHINGLE_SLOTS, np.int64)
        for batch in batches:
            for x in chosen(batch)["shingles"]:
                counts[(np.frombuffer(x.as_buffer(), np.uint64) % np.uint64(SHINGLE_SLOTS)).astype(np.int64)] += 1
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    found = features.select("text_key", "shingles").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SHINGLE_SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    table = context.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, parts, firsts, left = chosen(batch), [], [], [np.zeros((2, 0))]
            for x, y in zip(batch["shingles"], batch["weights"], strict=True):
                shingles, weights = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.float32)
                times = table.value[(shingles % np.uint64(SHINGLE_SLOTS)).astype(np.int64)]
                order = np.lexsort((shingles, times))
                sums = np.cumsum(weights[order], dtype=np.float64)
                n, n_first = (1 + max(int(len(order) * (1 - x)), int(np.searchsorted(sums, sums[-1] * (1 - x), "right"))) for x in (least, of_smaller))
                kept = np.flatnonzero(times[order[:n]] > 1)
                left.append(np.stack([len(order) - kept, sums[-1] - sums[kept] + weights[order[kept]]]))
                parts.append(shingles[order[kept]])
                firsts.append(kept < n_first)
            of = pa.array(np.repeat(np.arange(len(parts)), [len(x) for x in parts]).astype(np.int64))
            shared = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            first = np.concatenate([np.zeros(0, bool), *firsts])
            sizes = [batch[c].take(of) for c in ("text_key", "n_shingles", "total_weight")]
            yield pa.RecordBatch.from_arrays([pa.array(shared), pa.array(first), *sizes, *map(pa.array, np.concatenate(left, 1))], ["part", "first", "a", *SIZES, *(f"{x}_left" for x in SIZES)])

    return write_through(features.mapInArrow(rarest, "part bigint, first boolean, a bigint, n_shingles double, total_weight double, n_shingles_left double, total_weight_left double"), "rare-shingles")


def _all_links(places: DataFrame, features: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """``links`` and those that join further classes of texts which share a bucket."""
    label, limit, parts = F.coalesce("component", "a").alias("label"), LEADERS, None
    # The text with the least of its own is near most others of the part, so it always leads too.
    central = F.max(F.struct(F.col("n_shingles_left") / F.col("n_shingles"), "a")).alias("central")
    while True:
        # As in the search for components, no side of a repeated join is broadcast.
        classes = connected_components(links).withColumnRenamed("node", "a").hint("merge")
        if parts is None:
            # Two texts alone in a bucket have been compared.
            labelled = places.where("n > 2").withColumnRenamed("text_key", "a").join(classes, "a", "left").select("a", "bucket", label)
            mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
            parts = _rarest_shingles(features, labelled.join(mixed, "bucket").select("a").distinct(), similarity)
        members = parts.join(classes, "a", "left").select(*parts.columns, label)
        sizes = members.groupBy("part", "label").agg(F.count("*").alias("n"), F.count_if("first").alias("firsts"), central).groupBy("part")
        sizes = sizes.agg(F.max_by("label", F.struct("n", "label")).alias("largest"), (F.sum("n") - F.max("n")).alias("others"), F.sum("firsts").alias("firsts"), F.max("central")["a"].alias("central"))
        # Of two texts to be compared, one isn't of the part's largest class, and one has the shingle among its first.
        # So either kind can lead, and the smaller does.
        sizes = sizes.where("others > 0 AND firsts > 0").withColumn("leading", F.least("others", "firsts"))
        members = write_through(members.join(sizes.hint("merge"), "part"), "parts")
        able = F.when(F.col("firsts") <= F.col("others"), F.col("first")).otherwise(F.col("label") != F.col("largest"))
        leads = (F.col("a") == F.col("central")) | able & (F.col("a").bitwiseAND((1 << 20) - 1) * F.col("leading") < limit << 20)
        leaders = members.where(leads).select("part", F.col("a").alias("b"), F.col("label").alias("leader_label"), F.col("first").alias("leader_first"), *(F.col(x).alias(f"leader_{x}") for x in (*SIZES, *(f"{x}_left" for x in SIZES))))
        pairs = members.join(leaders.hint("merge"), "part").where((F.col("label") != F.col("leader_label")) & (F.col("first") | F.col("leader_first")) & _may_share_enough(similarity))
        links = links.union(_linked(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), features, similarity))
        if (members.agg(F.max("leading")).first()[0] or 0) <= limit:
            return links
        limit *= GROWTH


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Put each document into the class of its near-duplicates: doc_id, class_id, class_size, is_first, text_key.

    Documents are in one class if a chain of pairs of at least ``similarity`` joins them. ``class_id`` is the smallest doc_id
    of the class, and the document with it, one of them if there are more, has ``is_first``. Equal texts are in one class, and so are
    all null or empty ones. Texts of fewer than five words are near only if they have the same words. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    weights = docs.sparkSession.sparkContext.broadcast(_word_weights(docs))
    signed = _signatures(docs, weights)
    places = signed.groupBy("text_key").agg(F.first("buckets").alias("buckets")).select("text_key", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    places = write_through(places.join(shared.hint("merge"), "bucket"), "buckets")
    features = _features(docs, places.select("text_key").distinct(), weights)
    texts = places.groupBy("text_key").agg(F.sum("n").alias("standing")).join(features.select("text_key", *SIZES).hint("merge"), "text_key")
    members = places.drop("n").join(texts.hint("merge"), "text_key").withColumnRenamed("text_key", "a")
    leader = F.struct(F.col("a").alias("b"), *(F.col(size).alias(f"leader_{size}") for size in SIZES))
    leaders = members.groupBy("bucket").agg(F.max_by(leader, F.struct("standing", "a")).alias("leader")).select("bucket", "leader.*")
    led = members.join(leaders.hint("merge"), "bucket").where("a <> b").where(_may_be_near(similarity))
    links = _linked(led.select("a", "b").distinct(), features, similarity)
    classes = connected_components(_all_links(places, features, links, similarity))
    labelled = signed.join(classes, signed["text_key"] == classes["node"], "left").select("doc_id", "text_key", F.coalesce("component", "text_key").alias("label"), F.monotonically_increasing_id().alias("row"))
    labelled = write_through(labelled, "document-classes")
    first = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"), F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first_row"))
    return labelled.join(first, "label").select("doc_id", "class_id", "class_size", (F.col("row") == F.col("first_row")).alias("is_first"), "text_key")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The first document of each class of near-duplicates, with all its columns."""
    doc, key = "_id", "_key"
    while {doc, key} & {name.lower() for name in docs.columns}:
        doc, key = f"_{doc}", f"_{key}"
    firsts = near_duplicate_classes(docs, similarity).where("is_first").select(F.col("doc_id").alias(doc), F.col("text_key").alias(key))
    keyed = docs.withColumns({doc: F.col("doc_id").cast("bigint"), key: F.xxhash64(F.coalesce("text", F.lit("")))})
    kept = keyed.join(firsts, keyed[doc].eqNullSafe(firsts[doc]) & (keyed[key] == firsts[key]), "left_semi")
    return kept.dropDuplicates([doc, key]).drop(doc, key)
