"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _poisson_table(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, ... repetitions, as far as doubles tell them from 1."""
    most = (mean + 12 * F.sqrt(mean) + 30).cast("int")
    log_terms = F.transform(F.sequence(F.lit(1), most), lambda k: F.log(mean) - F.log(k.cast("double")))
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        log_terms,
        start,
        lambda state, term: F.struct(
            (state["log_p"] + term).alias("log_p"),
            F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(state["log_p"] + term))).alias("sums"),
        ),
        lambda state: state["sums"],
    )


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Per source, its size in bytes and the mean number of times that its documents are to appear.

    ``weights`` are the shares of the mixture by source; a source without one gets 0. Without ``weights``, a
    source's share is its size to the power of ``exponent``, which lifts small sources. The mixture is about
    ``epochs`` times as large as ``docs``. Each document counts one byte besides its text, for its end.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        weight = F.pow(F.col("bytes").cast("double"), F.lit(exponent))
    else:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(table[F.coalesce("source", F.lit(""))].cast("double"), F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    totals = sizes.agg(F.sum("weight").alias("w"), F.sum("bytes").alias("b")).first()
    scale = epochs * (totals["b"] or 0) / totals["w"] if totals["w"] else math.nan
    return sizes.select("source", "bytes", F.when(F.col("weight") > 0, F.col("weight") * F.lit(scale) / F.col("bytes")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document as a Poisson draw with its source's ``rate`` as mean says, and shuffle all copies.

    The draw inverts the Poisson distribution at a uniform number hashed from the document's id, text and ``seed``, so a
    run can be repeated, and equal rows get equal draws. Documents come with all their columns and ``copy``, from 1, in place of a column of that name.
    Copies are dealt to partitions and ordered there by hash, which needs one shuffle. A null source is a source like any other.
    """
    docs = docs.drop("copy")
    tables = rates.select(F.col("source").alias("_source"), _poisson_table(F.greatest("rate", F.lit(1e-300))).alias("_sums"))
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    drawn = docs.join(tables, docs["source"].eqNullSafe(tables["_source"]), "left").withColumn("_u", uniform)
    times = F.size(F.filter("_sums", lambda p: p <= F.col("_u")))
    copies = drawn.withColumn("_times", times).where("_times > 0").withColumn("copy", F.explode(F.expr("sequence(1, _times)")))
    order = F.xxhash64("doc_id", "text", "copy", F.lit(seed + 1))
    return copies.select(*[docs[c] for c in docs.columns], "copy", order.alias("_order")).repartition("_order").sortWithinPartitions("_order").drop("_order")
