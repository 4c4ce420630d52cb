"""Shards that all hold the same mixture of sources.

Every source's documents are ranked in a seeded random order.  A document's rank as a fraction of
its source's size says how far along the whole corpus it belongs.  Sorted by this fraction, the
sources interleave in proportion, and cutting the order into equal pieces gives shards with
the corpus's own mixture.

No source is ranked in one task.  Ranks are counted per source and hash range, and
places per range of fractions; both kinds of range hold about ``RANGE_ROWS`` rows, however
large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
RANGE_ROWS = 5_000


def _unit(*values: Column | str) -> Column:
    """A repeatable number from 0 up to 1 from a hash of the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def _fractions(rows: DataFrame, ranges: int, seed: int, *order: str) -> DataFrame:
    """Add how far along its source every row comes, and the range that holds this fraction."""
    whole = Window.partitionBy("source")
    counts = rows.groupBy("source", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "source", "range", (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("before"),
        F.sum("n").over(whole).alias("all"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("source", "range").orderBy(*order)) - 1
    # A source's own offset keeps sources with a single document from meeting in the middle.
    return rows.join(counts, ["source", "range"]).withColumn(
        "fraction", (rank + _unit(F.lit(seed), F.col("source"))) / F.col("all")).withColumn(
        "part", F.least(F.floor(F.col("fraction") * ranges), F.lit(ranges - 1))).drop("range", "before", "all")


def interleave(documents: DataFrame, shards: int, stratum: str, key: str, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in it, gapless from 0) to every row.

    Shards differ by at most one row, and each source's rows per shard by at most a few from its
    share.  The order follows from the seed and the values of ``key``, then from all other columns
    but maps, so reruns agree whatever the partitioning; rows that equal each other in all of them
    are interchangeable.  A null source is a source of its own.  Existing columns named shard or
    slot are replaced.
    """
    documents = documents.drop("shard", "slot")
    total = documents.count()
    ranges = 1 + total // RANGE_ROWS
    plain = sorted(f.name for f in documents.schema if "map<" not in f.dataType.simpleString())
    rows = documents.select(
        F.struct("*").alias("row"), F.to_json(F.struct(F.col(stratum).alias("s"))).alias("source"),
        _unit(F.lit(seed), F.col(key)).alias("draw"), F.xxhash64(*plain).alias("tie")).withColumn(
        "range", F.floor(F.col("draw") * ranges))
    # Which of two rows with the same draw comes first doesn't change the counts.
    parts = _fractions(rows.drop("row", "tie"), ranges, seed, "draw").groupBy("part").agg(
        F.count(F.lit(1)).alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    order = Window.partitionBy("part").orderBy("fraction", "source", "tie")
    place = (F.col("before") + F.row_number().over(order) - 1).cast("long")
    placed = _fractions(rows, ranges, seed, "draw", "tie").join(parts, "part").select("row", place.alias("place"))
    placed = placed.withColumn("shard", F.expr(f"place * {shards} div {max(total, 1)}"))
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"),
                         F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}").alias("slot"))


def write_shards(placed: DataFrame, path: str, files: int) -> None:
    """Write placed rows in order of their slots, one folder per shard, from ``files`` tasks."""
    placed.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (plus one) and its text's checksum."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(documents, SHARDS, "source", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
