"""Whitens embedding vectors, computing each distinct vector once.

Vectors on an integer grid repeat: copies of a document have the same embedding.
So equal vectors are grouped first, and the covariance is fitted on the distinct
ones, each weighted by its number of copies or by one. Tasks multiply their
centred vectors and the products are added up in Spark; only a matrix of the
size dimensions x dimensions reaches the driver. Each distinct vector is then
projected once and joined back to the rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.joins import join_counted
from matchlake.operators.matrices import added_up
from matchlake.session import prepare_session, run_folder
from matchlake.sources.landed import read_input

# Grid steps per unit, and the grid value of zero.
STEPS = 64
ORIGIN = 1_000_000
# Components with the largest eigenvalues that are returned.
COMPONENTS = 16
# Components with less of the whole variance than this are rounding errors.
LEAST_SHARE = 1e-12
# Vector entries that a task works on at once.
BLOCK_ENTRIES = 1 << 20

RESULT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def on_grid(vector: str, steps: int = STEPS, origin: int = ORIGIN) -> Column:
    """A vector's entries as grid numbers; null if it or an entry is null, not finite or beyond 2^31 steps."""
    def place(c: Column) -> Column:
        scaled = c.cast("double") * steps
        return F.when(F.abs(scaled) < F.lit(2.0 ** 31), F.floor(scaled) + F.lit(origin).cast("bigint"))

    grid = F.transform(vector, place)
    return F.when(F.forall(grid, lambda c: c.isNotNull()), grid)


def _blocks(batches: Iterable[pa.RecordBatch], vector: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cuts batches into blocks of bounded size, with their vectors as a matrix."""
    step = max(1, BLOCK_ENTRIES // size)
    for batch in batches:
        for low in range(0, batch.num_rows, step):
            part = batch.slice(low, step)
            yield part, part.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sum(vectors: DataFrame, size: int, product: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``product(matrix, weights)`` over all vectors."""
    def products(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part, matrix in _blocks([batch], "vector", size):
            yield product(matrix, part.column("weight").to_numpy())

    return added_up(vectors.select("vector", "weight"), size, products, kind)


def _total(matrix: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return (matrix * weight[:, None]).sum(axis=0, keepdims=True)


def _covariance(vectors: DataFrame, size: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def block(matrix: np.ndarray, weight: np.ndarray) -> np.ndarray:
        c = centred(matrix)
        return (c * weight[:, None]).T @ c

    return _sum(vectors, size, block) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = False) -> DataFrame:
    """Whitened coordinates of every row of ``vectors`` (vec_id, x), x an array of grid numbers.

    One row per vec_id and component, numbered from 1 by falling eigenvalue: the
    weight n of the fit, ``deviation`` (the sum of (n*x - sum of all)^2, exact; null if
    it exceeds a long), the ``whitened`` coordinate, the share of the variance that the
    component explains, and the largest error of the whitened vectors' covariance.
    ``by_copies`` weighs a distinct vector by its rows instead of by one.

    Rows without a vector give none, nor do vectors of another length than most.
    Components without variance are left out, so equal vectors alone, like an empty
    table, give no rows. Rows that repeat are returned as often.
    """
    spark = vectors.sparkSession
    prepare_session(spark)
    folder = run_folder(spark, "whitening")
    rows = vectors.filter(F.size("x") > 0)
    grouped = rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    grouped.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    weight = F.col("copies") if by_copies else F.lit(1).cast("bigint")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows"), F.sum(weight).alias("n"))
    most = lengths.orderBy(F.desc("rows"), F.desc("size")).first()
    nothing = spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {RESULT}")
    if most is None:
        return nothing
    size, n = most["size"], most["n"]
    fit = distinct.filter(F.size("x") == size).select("x", "copies", F.col("x").alias("vector"), weight.alias("weight"))
    total = _sum(fit, size, _total, "bigint")[0]

    def centred(matrix: np.ndarray) -> np.ndarray:
        return (n * matrix - total) / n  # the difference is exact

    values, axes = np.linalg.eigh(_covariance(fit, size, n, centred))
    trace = values.sum()
    best = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_SHARE * trace]
    if not best:
        return nothing
    scaled = axes[:, best] / np.sqrt(values[best])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _blocks(batches, "x", size):
            apart = n * matrix - total
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * 0.999
            yield pa.RecordBatch.from_arrays(
                [part.column("x"), part.column("copies"), part.column("weight"),
                 pa.array((apart * apart).sum(axis=1), mask=~fits), pa.array(list((apart / n) @ scaled), pa.list_(pa.float64()))],
                names=["x", "copies", "weight", "deviation", "vector"])

    keys = [F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("key2")]
    (fit.select("x", "copies", "weight")
     .mapInArrow(project, "x array<bigint>, copies long, weight long, deviation long, vector array<double>")
     .select(*keys, "copies", "weight", "deviation", "vector").write.parquet(f"{folder}/whitened"))
    whitened = spark.read.parquet(f"{folder}/whitened")
    middle = _sum(whitened, len(best), _total)[0] / n
    error = np.abs(_covariance(whitened, len(best), n, lambda m: m - middle) - np.eye(len(best))).max()

    explained = F.array(*[F.lit(float(values[i] / trace)) for i in best])
    back = join_counted(rows.select("vec_id", *keys), whitened.drop("weight"), ["key", "key2"], "copies")
    return (back.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every embedding, whitened over all distinct ones."""
    embeddings = read_input(spark, folder, "embeddings")
    return whiten(embeddings.select("vec_id", on_grid("embedding").alias("x")))
