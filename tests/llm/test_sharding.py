from collections import Counter

import cabmeter.llm.sharding as sharding
from cabmeter.llm.sharding import interleave, write_shards


def placed(frame, shards=8, seed=0):
    return [tuple(r) for r in interleave(frame, shards, "source", "doc_id", seed).select(
        "doc_id", "source", "text", "shard", "slot").collect()]


def test_shards_match_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 40)  # many small ranges
    rows = [(i, "web" if i % 3 else "books" if i % 2 else None, f"text {i % 50}", "x") for i in range(1003)]
    rows += [(5000 + i, f"host {i}", "", "x") for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, shard string")
    found = placed(frame)
    assert Counter(f[:3] for f in found) == Counter(r[:3] for r in rows)
    sizes = Counter(f[3] for f in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(f[4] for f in found if f[3] == shard) == list(range(size))
    whole = Counter(r[1] for r in rows)
    for source in ("web", "books", None):
        for shard in range(8):
            assert abs(sum(f[1] == source and f[3] == shard for f in found) - whole[source] / 8) <= 3
    single = Counter(f[3] for f in found if f[0] >= 5000)
    assert max(single.values()) <= 25
    assert sorted(found, key=str) == sorted(placed(frame.repartition(7)), key=str)
    assert sorted(found, key=str) != sorted(placed(frame, seed=1), key=str)


def test_repeated_rows_null_keys_and_small_tables(spark):
    schema = "doc_id long, source string, text string"
    rows = [(1, "a", "same"), (1, "a", "same"), (None, None, None), (None, "a", "x" * 100_000), (1, "a", "other")]
    found = placed(spark.createDataFrame(rows, schema), shards=3)
    assert Counter(f[:3] for f in found) == Counter(rows)
    assert sorted(Counter(f[3] for f in found).values()) == [1, 2, 2]
    assert placed(spark.createDataFrame([], schema)) == []


def test_shard_files_hold_whole_rows_in_order(spark, tmp_path):
    frame = spark.createDataFrame([(i, "ab"[i % 2], str(i)) for i in range(100)], "doc_id long, source string, text string")
    write_shards(interleave(frame, 4, "source", "doc_id"), str(tmp_path / "shards"), 4)
    for shard in range(4):
        rows = spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")).coalesce(1).collect()
        assert [r["slot"] for r in rows] == list(range(25))
