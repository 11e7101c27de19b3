"""Whiten embeddings: project them on their principal components, each scaled to unit variance.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X.  Each step multiplies X by a direction v and Xᵀ by the outcome u, both
within one distributed pass, and keeps all directions orthogonal to those
before.  What is left is a small bidiagonal matrix; its singular values and
vectors give the deviations and components of the data.

The u of a step is as long as the table, so it is never stored: it is X times a
short vector of coefficients, which is.  Vectors are fixed-point numbers, so sums
over any number of rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.sources.workspace import stage_parquet

#: An entry c is kept as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Greater entries cannot be kept exactly.
LARGEST = float(1 << 46)
#: Entries of a block of rows; 32 MB.
BLOCK_ENTRIES = 1 << 22


class Whitening(NamedTuple):
    """What the fit found; ``directions`` has one column for each component, ``variances`` fall."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, block: np.ndarray) -> np.ndarray:
        return _centred(block, self.rows, self.sums)

    def apply(self, block: np.ndarray) -> np.ndarray:
        return self.centred(block) @ (self.directions / np.sqrt(self.variances))


def _centred(block: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Rows less the mean; the whole part is taken off first, so that no digits are lost."""
    whole, rest = np.divmod(sums, rows)
    return (block - whole).astype(np.float64) - rest / rows


def pack_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Blocks of rows: ``keys``, ``size`` (entries of a row), ``entries`` (64-bit numbers) and their ``sums``.

    Rows without a vector, and vectors that are empty or hold an entry that is
    null, not finite or beyond ``LARGEST``, are left out.
    """
    entries = F.col("vector")
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).filter(
        (F.size(entries) > 0) & F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes):
                chosen = batch.filter(pa.array(sizes == size))
                step = max(1, BLOCK_ENTRIES // int(size))
                for first in range(0, chosen.num_rows, step):
                    part = chosen.slice(first, step)
                    block = np.floor(part.column(1).flatten().to_numpy() * SCALE).astype(np.int64) + SHIFT
                    sums = block.reshape(-1, size).sum(axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.column(0)], pa.list_(part.column(0).type)), pa.array([size], pa.int32()),
                         pa.array([block.tobytes()], pa.binary()), pa.array([sums], pa.list_(pa.int64()))],
                        ["keys", "size", "entries", "sums"])

    schema = f"keys array<{dict(vectors.dtypes)[key]}>, size int, entries binary, sums array<bigint>"
    return stage_parquet(rows.mapInArrow(packed, schema), "vector-blocks")


def _block(size: int, entries: bytes) -> np.ndarray:
    return np.frombuffer(entries, np.int64).reshape(-1, size)


def _sum_over_rows(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_block`` over all blocks; added up within tasks first, then by place."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for size, entries in zip(batch.column("size").to_pylist(), batch.column("entries")):
                found = of_block(_block(size, entries.as_buffer()))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = blocks.select("size", "entries").mapInArrow(partial, "place bigint, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return sums.column("value").to_numpy()


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of a vector that is orthogonal to all columns of a basis; twice, to full precision."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def fit_whitening(blocks: DataFrame, components: int = 32, seed: int = 0) -> Whitening | None:
    """Find the first ``components`` principal components of packed vectors; None without rows.

    Each step is one pass over the blocks.  Steps end when the wanted components are
    exact and all variance not yet seen is less than the last of them has, which
    rules out a missed one; at the latest after as many steps as a vector has
    entries.  Directions without variance are no components.
    """
    # A few numbers for each entry of a vector, however many rows there are.
    counts = blocks.groupBy("size").agg(F.sum(F.size("keys")).alias("rows")).limit(2).collect()
    if not counts:
        return None
    if len(counts) > 1:
        raise ValueError("vectors differ in length")
    size, rows = counts[0]
    places = blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("s"))
    sums = places.toArrow().sort_by("place").column("s").to_numpy()

    rng = np.random.default_rng(seed)
    precision = np.finfo(np.float64).eps
    seen = np.zeros((size, 0))            # v of each step
    coefficients = np.zeros((size, 0))    # u = X @ coefficients
    products = np.zeros((size, 0))        # Xᵀ u
    diagonal, above = [], []
    direction, link = rng.standard_normal(size), 0.0
    direction /= np.linalg.norm(direction)
    while True:
        step = direction - link * coefficients[:, -1] if link else direction
        known = np.column_stack([coefficients, step])

        def multiply(block: np.ndarray) -> np.ndarray:
            x = _centred(block, rows, sums)
            outcomes = x @ known
            return np.concatenate([x.T @ outcomes[:, -1], outcomes.T @ outcomes[:, -1], [np.vdot(x, x)]])

        *found, square, total = _sum_over_rows(blocks, multiply)
        product, overlaps = np.array(found[:size]), np.array(found[size:])
        step, product = step - coefficients @ overlaps, product - products @ overlaps
        length = np.sqrt(max(square - overlaps @ overlaps, 0.0))
        seen = np.column_stack([seen, direction])
        if length <= size * precision * np.sqrt(total):
            length, step, product = 0.0, np.zeros(size), np.zeros(size)
        else:
            step, product = step / length, product / length
        coefficients, products = np.column_stack([coefficients, step]), np.column_stack([products, product])
        diagonal.append(length)

        left, deviations, right = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        rest = _orthogonal(product - length * direction, seen)
        link = float(np.linalg.norm(rest))
        wanted = min(components, size)
        unseen = total - np.sum(deviations**2)
        exact = len(diagonal) >= wanted and np.all(
            link * np.abs(left[-1, :wanted]) <= 4 * precision * deviations[0])
        if len(diagonal) == size or total == 0 or (exact and unseen < deviations[wanted - 1] ** 2):
            break
        if link <= size * precision * np.sqrt(total):  # all that this start leads to is found
            link, rest = 0.0, _orthogonal(rng.standard_normal(size), seen)
        direction = rest / np.linalg.norm(rest)
        above.append(link)

    kept = deviations[:wanted] > size * precision * max(np.sqrt(total), precision)
    directions = (seen @ right.T)[:, :wanted][:, kept]
    return Whitening(rows, sums, directions, deviations[:wanted][kept] ** 2 / rows, total / rows)


def identity_error(blocks: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest absolute difference."""
    count = len(fitted.variances)

    def moments(block: np.ndarray) -> np.ndarray:
        whitened = fitted.apply(block)
        return np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])

    found = _sum_over_rows(blocks, moments) / fitted.rows
    means, squares = found[:count], found[count:].reshape(count, count)
    return float(np.abs(squares - np.outer(means, means) - np.eye(count)).max())


def apply_whitening(blocks: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """Per row: key, ``deviation`` and ``whitened``, one number for each component.

    ``deviation`` is the sum over all entries x of (rows * x - sum of x)²; it is null
    where it does not fit into a bigint.
    """
    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (size, entries) in enumerate(zip(batch.column("size").to_pylist(), batch.column("entries"))):
                block = _block(size, entries.as_buffer())
                whitened = fitted.apply(block)
                about = np.square(fitted.centred(block) * fitted.rows).sum(axis=1)
                # Whole numbers that wrap around are right again if the result fits.
                exact = np.square(fitted.rows * block - fitted.sums).sum(axis=1)
                offsets = np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[at].values, pa.array(exact, mask=about >= 2.0**63),
                     pa.ListArray.from_arrays(offsets, whitened.ravel())], ["key", "deviation", "whitened"])

    key_type = dict(blocks.dtypes)["keys"].removeprefix("array<").removesuffix(">")
    schema = f"key {key_type}, deviation bigint, whitened array<double>"
    return blocks.select("keys", "size", "entries").mapInArrow(applied, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the first 32 principal components, one row for each of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    blocks = pack_vectors(vectors)
    fitted = fit_whitening(blocks)
    columns = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double,"
               " identity_error double")
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(share)) for share in fitted.variances / fitted.total_variance])
    rows = apply_whitening(blocks, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.rows).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, "at").alias("explained"),
        F.lit(identity_error(blocks, fitted)).alias("identity_error"))
