"""Passages that repeat across documents, found by the order of all their suffixes.

The suffixes of a collection of strings are sorted column by column: every round puts one more
symbol in front of each string and places the grown suffixes by the Burrows-Wheeler
transform of the round before, along with the prefixes that neighbours have in common. In the
end, neighbours with 100 bytes in common are the repeats.

To spread this over a cluster, texts are cut into strings around anchors. The anchor of a
100-byte window is the least hashed piece in it, so equal windows have equal anchors, and
strings with one anchor go to one task. Equal strings enter once. Where a common line stands in
very many surroundings, its anchor has too many strings for a task; these are cut into their single
windows, whose hashes are compared instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.joins import free_name
from tidemark.llm.shingles import FACTOR, INVERSE, mix, powers, slices
from tidemark.session import new_run_dir, ship_package

#: Bytes of a window, and of the pieces that anchors are chosen from.
WINDOW, PIECE = 100, 48
#: Bytes of strings sorted together, so few that the work stays in a processor's cache, and the most
#: that one anchor may add to them.
SORTED_AT_ONCE, LARGE_ANCHOR = 48 << 10, 1 << 20
#: Strings cut into single windows together; bounds the memory of their hashes.
STRINGS_AT_ONCE = 10_000
BYTE_VALUES = np.random.default_rng(21).integers(1, 1 << 63, 256, np.uint64)


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors: ``(sums[b] - sums[a]) * factors[a]`` depends only on the bytes from a to b."""
    room = 1 << int(len(data)).bit_length()
    sums = np.cumsum(BYTE_VALUES[data] * powers(FACTOR, room)[:len(data)], dtype=np.uint64)
    return np.concatenate([[np.uint64(0)], sums]), powers(INVERSE, room)


def anchored_strings(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cut texts so that each 100-byte window lies in one string: text number, start, length, anchor, content hash."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return tuple(np.array([], np.int64) for _ in range(5))
    sums, back = running_sums(data)
    pieces = mix((sums[PIECE:] - sums[:-PIECE]) * back[:len(data) - PIECE + 1])
    bits = np.uint64(int(len(data)).bit_length())
    least = (pieces >> bits << bits) | np.arange(len(pieces), dtype=np.uint64)  # the leftmost of equal pieces
    span, wide = 1, WINDOW - PIECE + 1
    while span < wide:
        step = min(span, wide - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    anchor = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(texts)), np.maximum(lengths - WINDOW + 1, 0))
    start = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(lengths - WINDOW + 1, 0)) - np.maximum(lengths - WINDOW + 1, 0),
                                             np.maximum(lengths - WINDOW + 1, 0)) + begins[text]
    first = np.flatnonzero(np.diff(anchor[start], prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(first[1:], len(start)) - 1
    a, size = start[first], start[last] + WINDOW - start[first] if len(first) else first
    content = mix((sums[a + size] - sums[a]) * back[a] + size.astype(np.uint64))
    return text[first], a - begins[text[first]], size, pieces[anchor[a]].view(np.int64), content.view(np.int64)


def single_windows(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String number, offset and content hash of every 100-byte window in strings of that length or more."""
    lengths = np.array([len(s) for s in strings], np.int64)
    counts, begins = lengths - WINDOW + 1, np.cumsum(lengths) - lengths
    sums, back = running_sums(np.frombuffer(b"".join(strings), np.uint8))
    string = np.repeat(np.arange(len(strings)), counts)
    offset = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[string] + offset
    return string, offset, mix((sums[at + WINDOW] - sums[at]) * back[at]).view(np.int64)


def sort_suffixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of a collection in order: their string, their length, and the bytes (100 at most)
    that each has in common with the one before."""
    count, lengths = len(strings), np.array([len(s) for s in strings])
    data, ends = np.frombuffer(b"".join(strings), np.uint8), np.cumsum(lengths)
    before = np.zeros(count, np.uint16)  # the symbol in front of each suffix, from 1; 0 if not yet read
    common, owner, size = np.zeros(count, np.uint8), np.arange(count, dtype=np.int32), np.zeros(count, np.uint16)
    place = np.arange(count)
    for n in range(1, lengths.max(initial=0) + 1):
        grown = np.flatnonzero(lengths >= n)
        at = place[grown]
        before[at] = data[ends[grown] - n].astype(np.uint16) + 1
        order = np.argsort(before, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        k, unread = rank[at], len(order) - np.count_nonzero(before)
        padded, following = np.append(common, 0), np.append(order, 0)
        left, right = order[k - 1], following[k + 1]
        alike_left = (k > unread) & (before[left] == before[at])
        alike_right = (k + 1 < len(order)) & (before[right] == before[at])

        def shared(low: np.ndarray, high: np.ndarray) -> np.ndarray:  # one more than the least in common from low to high
            found = np.minimum.reduceat(padded, np.column_stack([low + 1, high + 1]).ravel())[::2] if len(low) else low
            return np.minimum(found.astype(np.int64) + 1, WINDOW).astype(np.uint8)

        new = count + k - unread
        old = np.ones(len(before) + len(new), bool)
        old[new] = False
        arrays = []
        for array, values in ((before, 0), (common, 0), (owner, grown), (size, n)):
            wider = np.empty(len(old), array.dtype)
            wider[old], wider[new] = array, values
            arrays.append(wider)
        following_common = shared(at[alike_right], right[alike_right])
        preceding_common = shared(left[alike_left], at[alike_left])
        before, common, owner, size = arrays
        common[new[alike_right] + 1] = following_common
        common[new[alike_left]] = preceding_common
        place[grown] = new
    return owner, size, common


def later_windows(strings: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges of ``strings`` (doc_id, start, string) in windows that also start earlier."""
    owner, size, common = sort_suffixes(list(strings["string"]))
    whole = np.flatnonzero(size >= WINDOW)
    owner, offset, group = owner[whole], (strings["string"].str.len().to_numpy()[owner] - size)[whole], np.cumsum(common < WINDOW)[whole]
    doc, start = strings["doc_id"].to_numpy()[owner], strings["start"].to_numpy()[owner] + offset
    order = np.lexsort((start, doc, group))
    doc, start, group = doc[order], start[order], group[order]
    later = np.diff(group, prepend=-1) == 0
    again = np.flatnonzero(np.diff(group, prepend=-1) == 0)  # the same place twice is no repeat
    first = np.maximum.accumulate(np.where(later, 0, np.arange(len(group))))
    again = again[(doc[again] != doc[first[again]]) | (start[again] != start[first[again]])]
    found = pd.DataFrame({"doc_id": doc[again], "start": start[again]}).sort_values(["doc_id", "start"])
    joined = (found["doc_id"].diff() == 0) & (found["start"].diff() <= WINDOW)
    runs = found.groupby((~joined).cumsum()).agg(doc_id=("doc_id", "first"), start=("start", "first"), end=("start", "last"))
    return runs.assign(end=runs["end"] + WINDOW).astype("int64")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id, start and end of bytes in 100-byte strings that also start earlier; ranges may overlap."""
    spark = docs.sparkSession
    ship_package(spark)
    path = new_run_dir(spark, "repeats")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, start, size, anchor, content = anchored_strings(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), pa.array(start << 8 | size), pa.array(anchor), pa.array(content)],
                ["doc_id", "place", "anchor", "content"])

    anchor = Window.partitionBy("anchor")
    (docs.mapInArrow(cut, "doc_id long, place long, anchor long, content long")
     .withColumn("copy", F.rank().over(Window.partitionBy("anchor", "content").orderBy("doc_id", "place")))
     .withColumns({"strings": F.count("*").over(anchor), "mixed": F.min("content").over(anchor) < F.max("content").over(anchor),
                   "large": F.sum(F.expr("if(copy = 1, place & 255, 0)")).over(anchor) > LARGE_ANCHOR})
     .where("strings > 1").selectExpr("doc_id", "place >> 8 AS start", "place & 255 AS size", "anchor", "mixed", "large",
                                      "copy > 1 AS copied")
     .write.parquet(path))
    strings = spark.read.parquet(path)
    copies = strings.where("copied").selectExpr("doc_id", "start", "start + size AS end")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, p["start"], p["anchor"], text[p["start"]:p["start"] + p["size"]])
                    for doc, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places"))) for p in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "start", "anchor", "string"])

    def cut_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in read(batches):
            for at in range(0, whole.num_rows, STRINGS_AT_ONCE):
                batch = whole.slice(at, STRINGS_AT_ONCE)
                string, offset, content = single_windows(batch["string"].to_pylist())
                doc, start, anchor = (batch[c].take(pa.array(string)) for c in ("doc_id", "start", "anchor"))
                yield pa.RecordBatch.from_arrays([doc, pc.add(start, pa.array(offset)), anchor, pa.array(content)],
                                                 ["doc_id", "start", "anchor", "content"])

    def texts_of(chosen: DataFrame) -> DataFrame:
        places = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "anchor")).alias("places"))
        return docs.join(places, "doc_id").select("doc_id", "text", "places")

    mixed = strings.where("mixed and not copied")
    sizes = {r.large: r.size for r in mixed.groupBy("large").agg(F.sum("size").alias("size")).collect()}
    groups = 1 + sizes.get(False, 0) // SORTED_AT_ONCE
    compared = (texts_of(mixed.where("not large")).mapInArrow(read, "doc_id long, start long, anchor long, string binary")
                .groupBy(F.pmod("anchor", F.lit(groups)).alias("group")).applyInPandas(
                    later_windows, "doc_id long, start long, end long"))
    found = copies.unionByName(compared)
    if True in sizes:
        windows = texts_of(mixed.where("large")).mapInArrow(cut_windows, "doc_id long, start long, anchor long, content long")
        place = F.struct("doc_id", "start")
        # the least place is found before the shuffle, and a join can divide a hot window where a ranking cannot
        first = windows.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
        found = found.unionByName(windows.join(first.drop("last"), ["anchor", "content"]).where(place > F.col("first"))
                                  .selectExpr("doc_id", "start", f"start + {WINDOW} AS end"))
    return found


def without_repeats(docs: DataFrame, result: Callable[[bytes, list[tuple[int, int]]], tuple], schema: str) -> DataFrame:
    """Apply ``result`` to each whole text and its removed runs (start, end), and add what it returns.

    ``docs`` has doc_id and text (binary). Nulls count as empty texts, which have no repeats. Earlier
    means a smaller doc_id, or an earlier start in the same document. Rows that share a doc_id count
    as the same document: what repeats in one of them is cut at the same place in all.
    """
    column = free_name(docs, "ranges")
    ranges = repeated_ranges(docs.select("doc_id", "text")).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(column))
    names = [f.split()[0] for f in schema.split(", ")]
    kept = [f for f in docs.schema if f.name != "text"]

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch["text"].to_pylist(), batch[column].to_pylist()):
                runs: list[list[int]] = []
                for r in ranges or []:
                    start, end = min(r["start"], len(text)), min(r["end"], len(text))
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    elif start < end:
                        runs.append([start, end])
                out.append(result(text, runs))
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in kept), *map(pa.array, list(zip(*out)) or [[]] * len(names))],
                [f.name for f in kept] + names)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.join(ranges, "doc_id", "left").select(*docs.columns, column).mapInArrow(finish, f"{types}, {schema}")


def remaining(text: bytes, runs: list) -> bytes:
    ends = [0, *(end for _, end in runs)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(text)]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; characters that a cut divides go as well."""
    binary = docs.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    cut = without_repeats(binary, lambda text, runs: (remaining(text, runs).decode("utf-8", "ignore"),), "text string")
    return cut.select(docs.columns)


def repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return without_repeats(
        docs, lambda text, runs: (len(text), sum(b - a for a, b in runs), len(runs),
                                  hashlib.sha256(remaining(text, runs)).hexdigest()),
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
