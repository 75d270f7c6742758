"""Vector searches against a comparison with every vector."""

import numpy as np

from kvtally.llm import exact_topk, lsh_search, vectors


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_exact_search_equals_scoring_everything(spark):
    rng = np.random.default_rng(2)
    matrix = rng.integers(-3, 4, (900, 6)).astype(float)  # many ties
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [1.0]), (None, [1.0] * 6)]
    table = vectors.usable_vectors(_table(spark, [(i, row.tolist()) for i, row in enumerate(matrix)] + odd), zero=True)
    got = exact_topk.exact_top_k(spark, table, table.filter("vec_id % 50 = 0"), 7).collect()
    want = set()
    for i in range(0, 900, 50):
        scores = matrix @ matrix[i]
        scores[i] = -np.inf
        order = np.lexsort((np.arange(900), -scores))[:7]
        want |= {(i, place + 1, int(j), int(scores[j])) for place, j in enumerate(order)}
    assert {tuple(row) for row in got} == want


def test_exact_search_ranks_scores_of_any_size(spark):
    rng = np.random.default_rng(4)
    small = rng.integers(-90, 90, (300, 8)).astype(float)
    outlier = small.copy()
    outlier[7, 2] = 2.0 ** 48
    for matrix in (outlier, small * 2.0 ** 22, small * 2.0 ** 40):
        table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(matrix)], "vec_id long, v array<double>")
        got = exact_topk.exact_top_k(spark, table, table.filter("vec_id % 50 = 7"), 5).collect()
        want, whole = set(), [[int(x) for x in row] for row in matrix]
        for i in range(7, 300, 50):
            scores = {j: sum(x * y for x, y in zip(whole[i], whole[j])) for j in range(300) if j != i}
            best = sorted(scores, key=lambda j: (-scores[j], j))[:5]
            want |= {(i, n + 1, j, max(-2 ** 63 + 1, min(2 ** 63 - 1, scores[j]))) for n, j in enumerate(best)}
        assert {tuple(row) for row in got} == want


def test_near_neighbours_are_found(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(1500, 16)).astype(np.float32)
    table = vectors.usable_vectors(_table(spark, [(i, row.tolist()) for i, row in enumerate(matrix)] + [(5000, [0.0] * 16)]), zero=False)
    got = lsh_search.nearest_neighbours(spark, table.checkpoint(), table.filter("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for i in range(0, 1500, 50):
        distance = np.sqrt(((matrix.astype(float) - matrix[i].astype(float)) ** 2).sum(axis=1))
        distance[i] = np.inf
        own = {r.vec_id: r.score for r in got if r.query_id == i}
        hits += len(set(np.argsort(distance)[:10].tolist()) & set(own))
        assert all(score == distance[j] for j, score in own.items())
    assert hits >= 0.9 * 300


def test_small_tables_give_all_neighbours(spark):
    for size in (1, 3, 6, 11):
        # every second vector repeats the one before it, so distances tie
        matrix = np.repeat(np.random.default_rng(size).normal(size=(size, 8)), 2, axis=0)[:size].astype(np.float32).astype(float)
        table = vectors.usable_vectors(_table(spark, [(i, row.tolist()) for i, row in enumerate(matrix)]), zero=False)
        got = lsh_search.nearest_neighbours(spark, table, table, 10).collect()
        want = set()
        for i in range(size):
            away = {j: float(np.sqrt(((matrix[i] - matrix[j]) ** 2).sum())) for j in range(size) if j != i}
            want |= {(i, n + 1, j) for n, j in enumerate(sorted(away, key=lambda j: (away[j], j)))}
        assert {(r.query_id, r.rank, r.vec_id) for r in got} == want


def test_empty_tables_give_empty_results(spark):
    none = vectors.usable_vectors(_table(spark, []), zero=False)
    assert exact_topk.exact_top_k(spark, none, none, 3).count() == 0
    assert lsh_search.nearest_neighbours(spark, none, none, 3).count() == 0
