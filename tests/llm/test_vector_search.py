import numpy as np
import pytest

from courtline.llm import graph_index, threshold_topk


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    centres = random.normal(0, 1, (8, 16))
    vectors = (centres[random.integers(0, 8, 1500)] + random.normal(0, 0.4, (1500, 16))).astype(np.float32)
    vectors[100:140] = vectors[100]  # equal vectors
    return vectors


def table(spark, vectors):
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<float>")


def test_graph_search_finds_the_nearest(spark, rows):
    vectors = table(spark, rows)
    index = graph_index.build_index(vectors, shard_vectors=500)
    found = graph_index.search_index(index, vectors.where("vec_id % 20 = 0"), k=10).collect()
    exact = hits = 0
    for q in range(0, 1500, 20):
        distance = np.sqrt(((rows.astype(float) - rows[q]) ** 2).sum(1))
        distance[q] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in mine] == list(range(1, 11)) and all(s == pytest.approx(distance[v]) for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(1500), distance))[:10].tolist()))
        exact += 10
    assert hits >= 0.95 * exact


@pytest.mark.parametrize("count", [0, 1, 3, 1500])
def test_highest_inner_products_are_exact(spark, rows, count):
    vectors = table(spark, rows[:count]).where("vec_id < 9000")
    found = threshold_topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    whole = np.floor(256 * rows[:count].astype(float)).astype(int)
    expected = []
    for q in range(0, count, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(count), -scores)).tolist() if i != q][:5]
        expected += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(tuple(r) for r in found) == expected
