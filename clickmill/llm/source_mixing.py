"""Mix sources to target weights by repeating each document a Poisson number of times.

A source that should weigh more than it does is repeated, one that should weigh
less is thinned out.  The count of a document is the inverse of the Poisson
distribution at a uniform number hashed from its key, so every run and every
task agrees on it without keeping state.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.sources.workspace import stage_parquet

#: Rates are sent to every task up to this many sources (some 10 MB); beyond it they are joined by a shuffle.
BROADCAST_SOURCES = 20_000
#: A larger mean is drawn as the sum of several smaller ones, so exp(-mean) stays above zero.
MEAN_STEP = 16.0


def uniform(key: Column, *seeds: Column) -> Column:
    """A number in [0, 1) that is fixed by the key and the seeds."""
    return F.shiftrightunsigned(F.xxhash64(key, *seeds), 11) / F.lit(float(1 << 53))


def poisson_count(draw: Column, steps: Column, key: Column, seed: int) -> Column:
    """Sum of ``steps`` Poisson counts; ``draw`` is the cumulative distribution of one of them."""
    return F.aggregate(
        F.sequence(F.lit(1), steps), F.lit(0),
        lambda total, step: total + F.size(F.filter(draw, lambda below: below <= uniform(key, F.lit(seed), step))),
    )


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... up to where the rest is below double precision."""
    last = int(MEAN_STEP + 12 * math.sqrt(MEAN_STEP) + 20)
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(last)), start,
        lambda state, k: F.struct(
            (state["p"] * mean / k).alias("p"),
            F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + state["p"] * mean / k)).alias("sums"),
        ),
        lambda state: state["sums"],
    )


def repetition_rates(
    docs: DataFrame, source: str, text: str, weights: dict[str, float] | None = None, flatten: float = 0.5
) -> DataFrame:
    """Per source, the mean number of times its documents should occur.

    ``weights`` gives each source's share of the mixed text; sources it leaves
    out get none.  Without it, a source weighs its size to the power
    ``flatten``: 1 keeps the sources as they are, 0 makes them equal.  The mixed
    text is as long as the input in either case.
    """
    sizes = docs.groupBy(F.col(source).alias("mix_source")).agg(
        F.sum(F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        pairs = [F.when(F.col("mix_source") == name, F.lit(float(share))) for name, share in weights.items()]
        weight = F.coalesce(*pairs, F.lit(0.0))
    # One row per source, written once: the totals and the join below both read it.
    weighted = stage_parquet(sizes.withColumn("weight", weight), "source-sizes")
    all_size, all_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    mean = F.col("weight") / F.col("size") * ((all_size / all_weight) if all_weight else 0.0)
    return weighted.select("mix_source", mean.alias("mean"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    flatten: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Repeat documents so that sources reach their weights, in a random order over all partitions.

    Returns the input's columns and ``copy``, which numbers a document's
    repetitions from 0 and replaces an input column of that name.  A null source
    is a source of its own.  Rows with equal keys are repeated equally often.  An
    empty table gives an empty table.
    """
    rates = repetition_rates(docs, source, text, weights, flatten)
    steps = F.greatest(F.ceil(F.col("mean") / MEAN_STEP), F.lit(1)).cast("int")
    rates = rates.withColumn("steps", steps).withColumn("draw", _cumulative(F.col("mean") / F.col("steps")))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    names = [name for name in docs.columns if name != "copy"]
    # Packed, so that input columns cannot clash with those of the rates.
    rows = docs.select(F.struct(*names).alias("row"))
    rated = rows.join(rates, F.col("row")[source].eqNullSafe(F.col("mix_source")))
    times = poisson_count(F.col("draw"), F.col("steps"), F.col("row")[key], seed)
    copies = rated.select("row", times.alias("times")).filter("times > 0").select(
        "row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy"))
    place = F.xxhash64(F.col("row")[key], F.col("copy"), F.lit(seed + 1))
    mixed = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return mixed.select(*[F.col("row")[name].alias(name) for name in names], "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less and small ones more."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
