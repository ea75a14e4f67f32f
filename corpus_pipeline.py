"""From raw documents to packed training sequences, in stages that each keep their result.

A stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns
of ``docs``; the last returns the packed pieces. Every result is written as Parquet and
read again, so that a stage never repeats the work of those before it. Documents without a doc_id
pass the stages like any other, and so do several that share one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jaccard, packing, pii, quality, repeats
from tidemark.llm.joins import free_name
from tidemark.session import new_run_dir

#: Texts that a Python worker gets at a time. Worker and executor hold a batch several times over, and keep that memory.
TEXTS_AT_ONCE = 1_000


def limit_batches(spark: SparkSession) -> None:
    """From now on, Python workers of this session get at most ``TEXTS_AT_ONCE`` rows at a time.

    The setting stays, as the result of a stage is worked out only when the caller writes it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_AT_ONCE:
        spark.conf.set(name, str(TEXTS_AT_ONCE))


def with_own_ids(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a doc_id of its own for every row, and the name of the column with the given one.

    Rows without a doc_id, or with the same one, get numbers above all others, so that each is judged by
    itself. They are stored, so the numbers stay the same however often the rows are read.
    """
    given, path = free_name(docs, "given_id"), new_run_dir(spark, "own-ids")
    docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id").write.parquet(f"{path}/shared")
    shared = spark.read.schema("doc_id long").parquet(f"{path}/shared")
    docs = docs.withColumn(given, F.col("doc_id"))
    same = docs["doc_id"].eqNullSafe(shared["doc_id"])
    most = docs.agg(F.greatest(F.max("doc_id"), F.lit(0))).first()[0]
    (docs.join(shared, same, "left_semi").withColumn("doc_id", F.lit(most + 1) + F.monotonically_increasing_id())
     .write.parquet(f"{path}/numbered"))
    return docs.join(shared, same, "left_anti").unionByName(spark.read.schema(docs.schema).parquet(f"{path}/numbered")), given


def without(spark: SparkSession, docs: DataFrame, given: str, dropped: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``dropped``, with the given doc_id back in place.

    The ids are stored first: Spark then knows their size, and moves them instead of the texts while they are few.
    """
    path = new_run_dir(spark, "dropped")
    dropped.select("doc_id").write.parquet(path)
    left = docs.join(spark.read.schema("doc_id long").parquet(path), "doc_id", "left_anti").select(docs.columns)
    return left.withColumn("doc_id", F.col(given)).drop(given)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows, given = with_own_ids(spark, docs)
    return without(spark, rows, given, quality.judge_documents(rows, new_run_dir(spark, "text-statistics")).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near duplicates.

    Empty texts are alike to nothing and stay.
    """
    limit_batches(spark)
    rows, given = with_own_ids(spark, docs)
    return without(spark, rows, given, jaccard.similar_documents(rows).where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that also stand in an earlier document or earlier in the same one."""
    limit_batches(spark)
    return repeats.remove_repeats(docs).withColumn("n_chars", length_like(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of data in place of addresses and numbers that belong to persons."""
    limit_batches(spark)
    return pii.mask_personal_data(docs).withColumn("n_chars", length_like(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    limit_batches(spark)
    return packing.pack_documents(docs, new_run_dir(spark, "packed"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


def length_like(docs: DataFrame):
    return F.length("text").cast(docs.schema["n_chars"].dataType)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs, path = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{n}")
        docs = spark.read.parquet(f"{path}/{n}")
    return docs
