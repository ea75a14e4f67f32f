"""Packing of tokenized documents into training sequences of a fixed length.

Every partition packs its documents as they come, in bounded space: it keeps a fixed
number of open windows, puts a document's remainder where it fits best, and emits
the fullest window when it fits nowhere. What is still open at the end of the
partitions is merged afterwards.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import text_encoder
from tidemark.session import new_run_dir, ship_package

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
#: Leftover windows that one task merges.
MERGED_AT_ONCE = 50_000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, open boolean")


class OpenWindows:
    """A fixed number of windows that still have room."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.free: list[tuple[int, int]] = []  # (room, window), ascending

    def new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, length: int) -> tuple[int, int]:
        """The window and the offset for ``length`` tokens, at most a window's size."""
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) == self.most:
                self.free.pop(0)  # the fullest leaves as it is
            room, window = self.size, self.new()
        if room > length:
            insort(self.free, (room - length, window))
        return window, self.size - room


def pack_documents(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                   size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and pack them into sequences of ``size`` tokens.

    Returns a row per piece: doc_id, start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset in
    the sequence. Documents end with ``end_id``; those longer than a sequence fill whole
    sequences first. A null text counts as empty, so it packs as its end id alone.
    Rows that share a ``doc_id`` are packed apart. Pieces are kept under ``path``, a
    new folder in storage that all executors share.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        windows = OpenWindows(size, open_windows, TaskContext.get().partitionId() << 33)
        held: dict[int, list[tuple]] = {}  # pieces of the open windows
        for batch in batches:
            done = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder(text) + end
                tokens = len(ids) // 4
                whole = tokens - tokens % size
                done += [(doc, at, size, ids[4 * at: 4 * (at + size)], tokens, windows.new(), 0, False)
                         for at in range(0, whole, size)]
                if tokens > whole:
                    window, offset = windows.place(tokens - whole)
                    held.setdefault(window, []).append(
                        (doc, whole, tokens - whole, ids[4 * whole:], tokens, window, offset, False))
            still = {window for _, window in windows.free}
            for window in [w for w in held if w not in still]:
                done += held.pop(window)
            yield rows(done)
        yield rows([(*piece[:-1], True) for pieces in held.values() for piece in pieces])

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        columns = list(zip(*pieces)) or [()] * len(types)
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
     .mapInArrow(pack, PIECES).write.option("compression", "zstd").parquet(path))
    pieces = docs.sparkSession.read.schema(PIECES).parquet(path)
    return merge_open_windows(pieces, size)


def merge_open_windows(pieces: DataFrame, size: int) -> DataFrame:
    """Join the windows that partitions left open, by best fit over the largest first.

    Each partition leaves a fixed number of them, so their count follows the partitions,
    not the rows. They are dealt into groups of bounded size; each group ends with at most
    a few sequences that are not full.
    """
    windows = (pieces.where("open").groupBy("sequence_id").agg(F.sum("length").alias("used")))
    groups = 1 + windows.count() // MERGED_AT_ONCE

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged, out = OpenWindows(size, len(group), 0), []
        first: dict[int, int] = {}
        for window, used in group.sort_values(["used", "sequence_id"], ascending=False)[["sequence_id", "used"]].values:
            target, shift = merged.place(int(used))
            out.append((window, first.setdefault(target, window), shift))
        return pd.DataFrame(out, columns=["sequence_id", "merged_id", "shift"])

    moves = (windows.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("g"))
             .applyInPandas(merge, "sequence_id long, merged_id long, shift long"))
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    moved = pieces.where("open").join(moves, "sequence_id").select(
        "doc_id", "start", "length", "ids", "doc_tokens", F.col("merged_id").alias("sequence_id"),
        (F.col("offset") + F.col("shift")).alias("offset"))
    return pieces.where("not open").select(columns).unionByName(moved)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "packed"),
                            os.path.join(folder, "byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
