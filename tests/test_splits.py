"""Hash samples and splits: exact sizes, copies together, independent of partitioning."""

import hashlib
import math

from cabmeter.functions.hashing import seeded_uniform


def python_u(seed, key):
    return int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:13], 16) / 2 ** 52


def test_uniform_matches_definition(spark):
    df = spark.range(1, 50).withColumn("u", seeded_uniform("id", 42))
    for r in df.collect():
        assert r.u == python_u(42, r.id)
