"""Near duplicates among embeddings: all pairs above a cosine threshold, by cover trees.

Vectors are dealt into blocks of bounded size. In every block a cover tree groups them: a node's
centre lies within the node's radius of all its members, and radii halve from level to
level. Two trees are then descended together. A pair of nodes is dropped when their centres
are farther apart than both radii and the threshold's distance, and linked as a whole when all
their members must be near, so only nodes at about that distance are opened down to their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import new_run_dir, ship_package

THRESHOLD = 0.9
#: Vectors in a block; a task holds two blocks.
BLOCK = 8_192
#: Radius of the first level: about the distance at which vectors link, since wider nodes
#: would almost all have to be opened. Then the most vector pairs that two nodes compare at once.
TOP_RADIUS, COMPARED = 0.45, 1 << 20
#: Members this close to their centre count as equal: rounding hides what could divide them.
EQUAL = 1e-6


def cover(x: np.ndarray, radius: float, chunk: int = 256) -> np.ndarray:
    """For each unit vector the index of a centre within ``radius``; centres are their own."""
    centre, left, near = np.full(len(x), -1), np.arange(len(x)), 1 - radius ** 2 / 2
    while len(left):
        head = left[:chunk]
        close = x[head] @ x[head].T >= near
        for i in range(len(head)):  # the first not yet covered becomes a centre
            if centre[head[i]] < 0:
                centre[head[close[i] & (centre[head] < 0)]] = head[i]
        left = left[chunk:]
        found = np.flatnonzero(centre[head] == head)
        if len(left):
            likeness = x[left] @ x[head[found]].T
            best = likeness.argmax(axis=1)
            covered = likeness[np.arange(len(left)), best] >= near
            centre[left[covered]] = head[found[best[covered]]]
            left = left[~covered]
    return centre


class Node:
    """Members (rows of ``x``) within ``reach`` of a centre; opened to nodes of half the reach."""

    def __init__(self, x: np.ndarray, centre: int, members: np.ndarray):
        self.x, self.centre, self.members = x, centre, members
        self.reach = float(distance(x[members] @ x[centre]).max())

    def open(self) -> Iterator[Node]:
        centres = cover(self.x[self.members], self.reach / 2)
        for c in np.unique(centres):
            yield Node(self.x, int(self.members[c]), self.members[centres == c])


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * np.asarray(cosine, float), 0)) + 1e-7


def near_members(a: Node, b: Node, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Member lists of two nodes with the matrix of links between them, for all parts that have any.

    Instead of a matrix there is None where all members link.
    """
    apart, reach = distance(a.x[a.centre] @ b.x[b.centre]), a.reach + b.reach
    if apart > reach + distance(threshold):
        return
    if apart + reach < distance(threshold) - EQUAL:
        yield a.members, b.members, None
    elif len(a.members) * len(b.members) <= COMPARED or max(a.reach, b.reach) < EQUAL:
        rows = max(COMPARED // len(b.members), 1)
        for at in range(0, len(a.members), rows):
            part = a.members[at:at + rows]
            links = a.x[part] @ b.x[b.members].T >= threshold
            if links.any():
                yield part, b.members, links
    elif a.reach >= b.reach:
        for part in a.open():
            yield from near_members(part, b, threshold)
    else:
        for part in b.open():
            yield from near_members(a, part, threshold)


def roots(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each id in ``a`` and ``b`` reaches through the links."""
    none = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a, np.where(links, b, none).min(axis=1))
        new_b = np.minimum(b, np.where(links, new_a[:, None], none).min(axis=0))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def link_blocks(left: pd.DataFrame, right: pd.DataFrame | None, threshold: float) -> pd.DataFrame:
    """Links between two blocks, or within one: vec_id, n_links and a vec_id it is connected with."""
    blocks = []
    for block in (left, right if right is not None else left):
        x, node = np.stack(block["unit"]), block["node"].to_numpy()
        order = np.argsort(node, kind="stable")
        starts = np.flatnonzero(np.diff(node[order], prepend=-1))
        centres = node[order][starts]
        reach = np.maximum.reduceat(distance(np.einsum("ij,ij->i", x, x[node]))[order], starts)
        blocks.append((x, block["vec_id"].to_numpy(), np.split(order, starts[1:]), centres, reach))
    (x, ids, members, centres, reach), (y, other_ids, other_members, other_centres, other_reach) = blocks
    out = []
    for at in range(0, len(centres), 1024):
        part = slice(at, at + 1024)
        apart = distance(x[centres[part]].astype("f4") @ y[other_centres].astype("f4").T)
        near = apart <= reach[part, None] + other_reach + distance(threshold) + 1e-3  # single precision
        for i, j in zip(*np.nonzero(near)):
            i += at
            if right is None and j < i:
                continue
            a, b = (Node(v, int(c[k]), m[k]) for v, c, m, k in (
                (x, centres, members, i), (y, other_centres, other_members, j)))
            for rows, columns, links in near_members(a, b, threshold):
                a_ids, b_ids, within = ids[rows], other_ids[columns], right is None and i == j
                if links is None:
                    a_roots, b_roots = (np.full(len(k), min(a_ids.min(), b_ids.min())) for k in (a_ids, b_ids))
                    a_links = len(b_ids) - np.isin(a_ids, b_ids) if within else np.full(len(a_ids), len(b_ids))
                    b_links = np.full(len(b_ids), len(a_ids))
                else:
                    if within:
                        links &= a_ids[:, None] != b_ids
                    a_roots, b_roots = roots(links, a_ids, b_ids)
                    a_links, b_links = links.sum(axis=1), links.sum(axis=0)
                out.append((a_ids, a_links, a_roots))
                # within a node every link is met from both of its ends, and counts for the first
                out.append((b_ids, 0 * b_links if within else b_links, b_roots))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.array([], np.int64)] * 3
    found = pd.DataFrame(dict(zip(("vec_id", "n_links", "linked_to"), columns)))
    return found[(found["n_links"] > 0) | (found["linked_to"] != found["vec_id"])]


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for ``vectors`` (vec_id, embedding).

    Vectors link when their cosine, in double precision, is at least ``threshold``. Null and zero
    vectors, and those with a null or non-finite component, link with nothing; so do vectors
    without an id. Of rows that share a vec_id the one with the least embedding counts.
    All vectors must have the same length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).groupBy(
        "vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = 1 + vectors.count() // BLOCK
    sound = ("vec_id is not null and embedding is not null and "
             "forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity')) and "
             "exists(embedding, v -> v <> 0)")

    def build(block: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(block["embedding"])
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        return pd.DataFrame({"vec_id": block["vec_id"], "block": block["block"], "unit": list(x),
                             "node": cover(x, TOP_RADIUS)})

    def link(pair: pd.DataFrame) -> pd.DataFrame:
        sides = [side.reset_index(drop=True) for _, side in pair.sort_values(["block", "at"]).groupby("block")]
        if len(sides) == 1 and pair["first"].iloc[0] != pair["second"].iloc[0]:
            return pd.DataFrame({"vec_id": [], "n_links": [], "linked_to": []}, dtype="int64")
        return link_blocks(sides[0], sides[1] if len(sides) > 1 else None, threshold)

    trees = (vectors.where(sound).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .groupBy("block").applyInPandas(lambda b: build(b).assign(at=range(len(b))),
                                             "vec_id long, block long, unit array<double>, node long, at long"))
    path = new_run_dir(spark, "vector-links")
    (trees.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
     .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
     .groupBy("first", "second").applyInPandas(link, "vec_id long, n_links long, linked_to long").write.parquet(path))
    links = spark.read.schema("vec_id long, n_links long, linked_to long").parquet(path)
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    return (vectors.select("vec_id").join(links.groupBy("vec_id").agg(F.sum("n_links").alias("n")), "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
