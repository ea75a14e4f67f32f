"""Token ids in ORC files that are ordered by document.

ORC keeps an integer column as run-length encoded streams inside stripes that can
be read apart from each other. Row indexes and Bloom filters on ``doc_id`` let a
reader skip the stripes and row groups that hold none of the documents it asks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import text_encoder
from tidemark.session import new_run_dir, ship_package

#: Rows of one entry of the row index, and bytes of a stripe before compression.
INDEX_ROWS = 1_000
STRIPE_BYTES = 16 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to ORC files under ``path``.

    File after file, and row after row in a file, the documents ascend by
    ``doc_id``. Every document ends with ``end_id``. A null text counts as empty; a
    row without a ``doc_id`` comes first; rows that share one stay separate.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [encoder(text) + end for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])

    (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", INDEX_ROWS).option("orc.stripe.size", STRIPE_BYTES)
     .orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The files' rows (doc_id, ids); ``doc_ids`` skips stripes without these documents."""
    rows = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the sequence of all ids, and a checksum of its ids.

    Returns doc_id, start (ids before the document), n_tokens and ids_crc32 (of the ids
    as little-endian unsigned 32-bit integers). Running sums go file by file; only one
    total per file passes through a single task.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            ends, data = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            crc = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["doc_id"], pa.array(np.diff(ends), pa.int64()), pa.array(crc, pa.int64())],
                ["file", "doc_id", "n_tokens", "ids_crc32"])

    docs = (read_token_files(spark, path)
            .select(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"), "doc_id", "ids")
            .mapInArrow(measure, "file string, doc_id long, n_tokens long, ids_crc32 long"))
    # files are numbered in the order of their ranges
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (docs.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
             .select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start")))
    earlier = (Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (docs.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(files, "file")
            .select("doc_id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_positions(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and read their positions back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                      os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return token_positions(spark, path)
