import hashlib

import numpy as np

from cabmeter.llm.clustering import cluster_vectors


def plain_clusters(rows, clusters, rounds):
    """Every distance in Python integers."""
    kept = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), [int(np.floor(x * 256)) for x in v], i)
                  for i, v in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v))
    centroids = [v for _, v, _ in kept[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, vector, _ in kept:
            groups.setdefault(nearest(vector)[1], []).append(vector)
        for i, group in groups.items():
            centroids[i] = [sum(x) // len(group) for x in zip(*group, strict=True)]
    found = [(i, *nearest(v)) for _, v, i in kept]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sum(e for _, e, b in found if b == c), sum(e for _, e, _ in found), names[c])
                  for i, d, c in found)


def test_clusters_equal_whole_number_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] + draw.normal(scale=0.3, size=64)).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] + [0.0] * 63), (903, [None] + [0.0] * 63), (904, [0.0] * 64),
           (905, [float("inf")] * 64), rows[7], rows[7], (906, rows[7][1])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found = cluster_vectors(frame.repartition(5), clusters=9, rounds=3)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows + odd, 9, 3)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5] * 64), (2, [-0.5] * 64)], "vec_id long, embedding array<float>")
    found = cluster_vectors(frame).collect()
    assert {r["vec_id"] for r in found} == {1, 2} and {r["cluster"] for r in found} == {0, 1}
    assert {(r["distance"], r["inertia"]) for r in found} == {(0, 0)}
    assert cluster_vectors(frame.limit(0)).count() == 0
