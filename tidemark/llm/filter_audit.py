"""How document filters overlap, over every order in which they may be applied.

A filter's yield depends on what earlier filters left to it. Every document is reduced to the
set of filters that it fails, kept as a bit mask, and documents are counted per part of the
corpus and mask. Each such cell is then folded over all orders at once: what a whole cell
does at a step follows from its mask and the filters before it. A part has at most as
many cells as there are masks, so the folds cost the same for any number of documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

#: Filters by letter; the last is about the whole table and therefore no condition on a text.
FILTERS = "ABCDE"
DUPLICATE = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_conditions(text: Column) -> dict[str, Column]:
    """By letter, whether a text fails: few words, few different words, many capitals, or markup characters."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return part, mask, documents, good and toxic: documents counted by the filters that they fail.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic. Bit k of ``mask`` is
    set for the k-th of ``FILTERS``. Null texts are empty; a null source is the part ''. Documents
    without a label are neither good nor toxic. Of equal texts, all but the one with the smallest
    doc_id fail the duplicate filter; one without a doc_id comes last, and of rows that
    also share the doc_id one counts as the first.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, F.lit(1 << FILTERS.index(letter))).otherwise(F.lit(0))
                for letter, fails in text_conditions(text).items()), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"),
                         F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    path = new_run_dir(docs.sparkSession, "filter-failures")
    cell = ["part", "mask", "good", "toxic"]
    (judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
     .groupBy("digest", *cell)
     .agg(F.count("*").alias("n"), F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("first"))
     .write.parquet(path))
    texts = docs.sparkSession.read.parquet(path)
    originals = texts.groupBy("digest").agg(F.min(F.struct("first", *cell)).alias("o")).select("o.*")
    repeated = F.col("mask").bitwiseOR(F.lit(1 << FILTERS.index(DUPLICATE)))
    moved = (originals.select(*cell, F.lit(1).alias("n"))
             .unionByName(originals.select("part", repeated.alias("mask"), "good", "toxic", F.lit(-1).alias("n"))))
    return (texts.select("part", repeated.alias("mask"), "good", "toxic", "n").unionByName(moved)
            .groupBy("part", "mask").agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                         F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Return, per part, order of ``filters`` and step, what the filter at that step does there.

    ``cells`` is as ``failure_cells`` returns it. ``kept`` documents pass all steps so far and
    ``removed`` ones fail first here; ``redundant`` ones fail here but were removed before, and
    ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are parts of ``removed``.
    ``shapley`` is what the filter removes, summed over all orders.
    """
    orders = ["".join(order) for order in permutations(filters)]
    bits = F.lit([[1 << filters.index(letter) for letter in order] for order in orders])
    mask = F.col("mask").cast("int")

    def step(state: Column, bit: Column) -> Column:
        fails, lost = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(state["applied"]) != 0
        holds = [~fails & ~lost, fails & ~lost, fails & lost, mask == bit, fails & ~lost, fails & ~lost]
        weights = ["documents"] * 4 + ["good", "toxic"]
        counts = [F.when(h, F.col(w)).otherwise(F.lit(0)).cast("long").alias(c) for h, w, c in zip(holds, weights, COUNTS)]
        return F.struct(state["applied"].bitwiseOR(bit).alias("applied"),
                        F.concat(state["steps"], F.array(F.struct(*counts))).alias("steps"))

    none = F.array().cast("array<struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">>")
    start = F.struct(F.lit(0).alias("applied"), none.alias("steps"))
    folded = F.flatten(F.transform(bits, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))
    sums = (cells.select("part", F.posexplode(folded).alias("position", "counts"))
            .groupBy("part", "position").agg(*[F.sum(f"counts.{c}").alias(c) for c in COUNTS]))
    order = F.element_at(F.lit(orders), F.floor(F.col("position") / len(filters)).cast("int") + 1)
    named = sums.select("part", order.alias("filter_order"), (F.col("position") % len(filters) + 1).alias("step"), *COUNTS)
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(same_filter))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of five filters over the documents of every source."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(failure_cells(docs, labels))
