"""Embedding links against all pairs, and components against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from tidemark.llm import embeddings
from tidemark.llm.components import connected_components


def plain_components(nodes: list[int], pairs: list[tuple[int, int]]) -> dict[int, int]:
    smallest = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_components(spark):
    draw = random.Random(3)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    pairs += [(500, i) for i in range(501, 600)]
    table = spark.createDataFrame([*pairs, (7, None), (None, None)], "a long, b long")
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    found = {r.node: r.component for r in connected_components(table).collect()}
    assert found == {n: c for n, c in plain_components(list(linked), pairs).items()}
    assert connected_components(table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [8_192, 40])
def test_links_and_components(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(260, 12))
    x[100:160] = x[3] + rng.normal(size=(60, 12)) * 0.35  # a loose group around one vector
    x[160:200] = x[4] * rng.uniform(0.1, 9, size=(40, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]
    rows += [(900 + i, v, None) for i, v in enumerate(odd)] + [rows[3]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= embeddings.THRESHOLD
    np.fill_diagonal(links, False)
    smallest = plain_components(list(range(len(x))), list(zip(*(k.tolist() for k in np.nonzero(links)))))
    expected = {i: (int(links[i].sum()), smallest[i], smallest[i] == i) for i in smallest}
    expected |= {900 + i: (0, 900 + i, True) for i in range(len(odd))}
    found = embeddings.near_duplicates(table).collect()
    assert len(found) == len(expected) and {r.vec_id: tuple(r)[1:] for r in found} == expected


def test_thousands_of_equal_vectors(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([np.tile(rng.normal(size=8), (1_500, 1)), rng.normal(size=(1, 8)) * rng.uniform(0.1, 9, size=(1_500, 1))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: tuple(r)[1:] for r in embeddings.near_duplicates(table).collect()}
    assert found == {i: (1_499, i // 1_500 * 1_500, i % 1_500 == 0) for i in range(3_000)}


@pytest.mark.parametrize("compared", [1, 50, 3_000])
def test_nodes_of_any_size(monkeypatch, compared):
    monkeypatch.setattr(embeddings, "COMPARED", compared)
    rng = np.random.default_rng(compared)
    x = rng.normal(size=(300, 5))
    x[:60], x[60:120] = [1, 0, 0, 0, 0], [0.9, 0.19 ** 0.5, 0, 0, 0]  # at about the threshold's distance
    x[120:200] = x[0] + rng.normal(size=(80, 5)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids, threshold = rng.permutation(300), 0.9 + 1e-12
    block = pd.DataFrame({"vec_id": ids, "unit": list(x), "node": embeddings.cover(x, embeddings.TOP_RADIUS)})
    links = x @ x.T >= threshold
    np.fill_diagonal(links, False)
    smallest = plain_components(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(links))])
    halves = [block[:150].assign(node=embeddings.cover(x[:150], embeddings.TOP_RADIUS)),
              block[150:].assign(node=embeddings.cover(x[150:], embeddings.TOP_RADIUS))]
    for pairs in ([(block, None)], [(halves[0], None), (halves[1], None), tuple(halves)]):
        found = pd.concat([embeddings.link_blocks(*pair, threshold) for pair in pairs])
        counts = found.groupby("vec_id")["n_links"].sum()
        assert [counts.get(i, 0) for i in ids] == links.sum(axis=1).tolist()
        assert plain_components(ids.tolist(), found[["vec_id", "linked_to"]].values.tolist()) == smallest


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
