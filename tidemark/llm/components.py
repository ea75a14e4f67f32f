"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return node and component (its smallest node) for every node of ``edges`` (a, b: long).

    Each round hangs the larger neighbours of every node on its smallest neighbour, then the
    smaller ones too, until all components are stars; the number of rounds grows with the
    logarithm of the longest path. Rounds are written to shared storage, so a lost
    executor costs one round at most. Edges with a null end or equal ends join nothing.
    """
    spark, path = edges.sparkSession, new_run_dir(edges.sparkSession, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smaller = Window.partitionBy("a").orderBy("b")
    before = None
    for step in range(1_000):
        edges.write.parquet(f"{path}/{step}")
        edges = spark.read.schema("a long, b long").parquet(f"{path}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The smallest neighbour comes first and takes the node itself, then each other one once.
        edges = (large.withColumns({"m": F.first("b").over(smaller), "last": F.lag("b").over(smaller)})
                 .where("last is null or last < b").select(F.when(F.col("last").isNull(), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                           F.col("m").alias("b")))
    else:
        raise RuntimeError("the components did not settle")
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
