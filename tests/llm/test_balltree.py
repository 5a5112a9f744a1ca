"""The search by ball trees compared with all inner products in whole Python numbers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import balltree


def plain_search(rows, k, divisor):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in usable:
        if q % divisor == 0:
            scores = sorted((-max(-2 ** 63, min(2 ** 63 - 1, sum(map(int.__mul__, usable[q], v)))), i)
                            for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int, shard string, v double")


def test_search_equals_all_products(spark, monkeypatch):
    # Made-up vectors: clusters of different length, repeated ones, and rows that cannot be compared.
    monkeypatch.setattr(balltree, "SHARD_BYTES", 9000)
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 8)) * random.uniform(0.1, 3, size=(12, 1))
    data = (centres[random.integers(12, size=1500)] + random.normal(size=(1500, 8)) / 9).astype(np.float32)
    data[200:420] = data[100]
    rows = [(i, [float(x) for x in v], 1, "own", 0.5) for i, v in enumerate(data)]
    odd = [None, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [0.0] * 8, [], [3.0, 1.0], [2.0, -1.5]]
    rows += [(2000 + 5 * i, v, None, None, None) for i, v in enumerate(odd)]
    found = balltree.highest_products(vectors_of(spark, rows), F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 7, 5)


def test_scores_past_a_double_are_exact(spark):
    # Made-up large components, whose products pass 53 and 64 bits.
    rows = [(i, [float(2 ** 20 + i), float(3 ** i), -7.0], 0, "", 0.0) for i in range(12)] + [(50, [1e30, 1.0, 1.0], 0, "", 0.0)]
    found = balltree.highest_products(vectors_of(spark, rows), F.col("vec_id") % 2 == 0, k=4)
    exact = [(i, np.array(v, np.float32).tolist()) for i, v, *_ in rows]
    assert sorted(map(tuple, found.collect())) == plain_search(exact, 4, 2)


def test_branches_are_cut():
    # Made-up vectors in two far clusters: a query in one leaves most balls of the other out.
    random = np.random.default_rng(1)
    data = np.floor(1024 * np.concatenate([random.normal(size=(2000, 4)) / 50 + s for s in (1, -1)]))
    tree = balltree.BallTree(np.arange(4000), data)
    query, _, _ = tree.reachable(data[:1], np.array([0.0]))
    assert len(query) <= len(tree.levels[-1][1]) / 2 + 1


def test_no_vectors_and_columns_of_the_table(spark, tmp_path):
    vectors_of(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = balltree.highest_embedding_products(spark, str(tmp_path))
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert found.count() == 0
