"""Whitened embeddings: uncorrelated components of unit variance, fitted on integer vectors.

Entries are rounded down to multiples of 1/64 and kept as integers, so equal vectors are
equal exactly. Each distinct vector is then worked on once: its number of copies is its weight
in the covariance, and its whitened form is joined back to every row that has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.joins import join_distinct
from tidemark.session import new_run_dir, ship_package

STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Largest entry that is kept; beyond it the integers would no longer be exact.
LARGEST = float(1 << 40)
#: Share of the whole variance below which a component counts as constant.
CONSTANT = 1e-12


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``x``, the integer form of ``embedding``, for rows whose entries are all finite."""
    x = F.transform("embedding", lambda c: F.when(
        F.abs(c) <= LARGEST, F.floor(c.cast("double") * STEPS).cast("long") + OFFSET))
    return embeddings.select("vec_id", x.alias("x")).where((F.size("x") > 0) & F.forall("x", F.isnotnull))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(table: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``table`` of the flat array that ``values`` makes of each.

    Tasks send one array each, which Spark adds up entry by entry.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = values(batch)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    parts = table.mapInArrow(add, f"sums array<{kind}>").select(F.posexplode("sums").alias("at", "value"))
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    return np.array([r.value for r in rows])


def weighted_covariance(table: DataFrame, column: str, weight: str, centred: Callable[[np.ndarray], np.ndarray],
                        n: int) -> np.ndarray:
    """The covariance of ``column`` after ``centred``, which takes rows to a mean of about zero."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        y, w = centred(matrix(batch[column])), batch[weight].to_numpy()[:, None]
        return np.concatenate([((y * w).T @ y).ravel(), (y * w).sum(axis=0)])

    sums = column_sums(table.select(column, weight), products, "double") / n
    size = int(np.sqrt(len(sums)))
    mean = sums[size * size:]
    return sums[:size * size].reshape(size, size) - np.outer(mean, mean)


def whiten(embeddings: DataFrame, components: int = COMPONENTS, by_copies: bool = True) -> DataFrame:
    """Return a row per vector and component for ``embeddings`` (vec_id, embedding).

    Columns: vec_id, component (from 1, by falling variance), n (vectors fitted on), ``deviation`` (sum
    of squares of n * x less the sums of all x, exact), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error``, one value that tells how far the covariance of the result
    is from the identity at most. The fit counts every vector, or with ``by_copies`` off every distinct one.

    Left out are vectors that are null, empty, or hold null, non-finite or huge (over 2**40) entries, and
    those of another length than most. Rows that repeat come back as often as they are given. There
    are as many components as entries if these are fewer. Where all vectors agree along a component,
    ``whitened`` is null. Without vectors the result is empty.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    path, rows = new_run_dir(spark, "whitening"), integer_vectors(embeddings)
    rows.groupBy("x").agg(F.count("*").alias("copies")).write.parquet(f"{path}/vectors")
    vectors = spark.read.schema("x array<long>, copies long").parquet(f"{path}/vectors").withColumn(
        "weight", F.col("copies") if by_copies else F.lit(1).cast("long"))
    usual = vectors.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows"), F.sum("weight").alias("n")) \
        .orderBy(F.desc("rows"), F.desc("size")).first()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if usual is None:
        return spark.createDataFrame([], schema)
    size, n = usual["size"], usual["n"]
    vectors = vectors.where(F.size("x") == size)

    sums = [int(s) for s in column_sums(
        vectors, lambda batch: (matrix(batch["x"]) * batch["weight"].to_numpy()[:, None]).sum(axis=0), "long")]
    base = np.array([s // n for s in sums])
    rest = [s % n for s in sums]  # the mean is base + rest / n
    fraction, squared = np.array([r / n for r in rest]), sum(r * r for r in rest)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - fraction

    variances, directions = np.linalg.eigh(weighted_covariance(vectors, "x", "weight", centred, n))
    trace = float(variances.sum())
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    used = int((variances > CONSTANT * trace).sum())
    scaled = directions[:, :used] / np.sqrt(variances[:used])

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"])
            small = (x - base).astype(object)
            deviation = n * n * (small ** 2).sum(axis=1) - 2 * n * (small @ np.array(rest, object)) + squared
            whitened = pa.array((centred(x) @ scaled).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["copies"], batch["weight"], pa.array(map(Decimal, deviation), pa.decimal128(38, 0)), whitened],
                ["x", "copies", "weight", "deviation", "values"])

    form = "x array<long>, copies long, weight long, deviation decimal(38,0), values array<double>"
    vectors.mapInArrow(project, form).write.parquet(f"{path}/whitened")
    whitened = spark.read.schema(form).parquet(f"{path}/whitened")
    error = float(np.abs(weighted_covariance(whitened, "values", "weight", lambda y: y, n) - np.eye(used)).max()) if used else 0.0
    shares = F.lit([float(max(v, 0) / trace) if trace else 0.0 for v in variances])
    return (join_distinct(rows, whitened.drop("weight"), "x")
            .select("vec_id", "deviation", "values", F.posexplode(shares).alias("at", "explained"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.get("values", F.col("at")).alias("whitened"), "explained", F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings whitened to 32 components; a ``deviation`` that no long can hold is null."""
    found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
