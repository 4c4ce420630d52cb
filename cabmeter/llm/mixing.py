"""Mix text sources to target weights, with a multivariate-hypergeometric splitting tree.

Each source gets a target in words: its weight's share of the whole, but never more than a
few times its own size.  Its documents fall into blocks, and every pass over a source takes
its blocks in a new permuted order; the last pass stops at the target.  A binary tree then
splits the drawn blocks of all sources among output shards.  At each node the number of
blocks of each source that go left is a multivariate-hypergeometric draw, so that every
shard is a fair sample of the mix while all quotas stay exact.  Rows are shuffled within
their shard only.  All draws hash the seed, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.session import shared_dir

SHARD_WORDS = 20_000_000
"""Output shards hold about so many words, 100 to 150 MB of text."""
LEAST_LEVELS = 5
"""The tree has two to the power of so many shards at least, to occupy small clusters."""
BLOCKS_PER_SHARD = 16
"""Blocks of a source for each output shard, so that shards of any number fill evenly."""
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source (columns source, size).

    Sources in code point order, null last, weigh 1, 2, 3, repeating.  Targets add up to
    all words; what a source can't take within ``repeats`` times its size goes to the others
    by weight.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", (F.row_number().over(ordered) - 1) % 3 + 1)
    # In order of the level at which sources are full: the first that isn't sets the level.
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = F.coalesce(repeats * F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumns({
        "level": (F.sum("source_size").over(everything) - full) / open_weight,
        "limit": repeats * F.col("source_size") / F.col("weight")})
    level = F.min(F.when(F.col("level") <= F.col("limit"), F.struct("limit", "level"))).over(everything)["level"]
    return levels.withColumn("level", level).select(
        "source", "source_size",
        F.least(F.col("level") * F.col("weight"), (repeats * F.col("source_size")).cast("double")).alias("target"))


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(2**53)


def _hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many marked items are among the drawn, by inversion from the mode outwards."""
    low, high = F.greatest(F.lit(0), drawn + marked - total), F.least(drawn, marked)
    mode = F.least(high, F.greatest(low, F.floor((drawn + 1) * (marked + 1) / (total + 2)))).cast("long")
    reach = (12 * F.sqrt(drawn * marked / F.greatest(total, F.lit(1))) + 12).cast("long")
    none = F.array().cast("array<long>")
    top, bottom = F.least(high, mode + reach), F.greatest(low, mode - reach)
    steps = F.concat(F.when(top > mode, F.sequence(mode + 1, top)).otherwise(none),
                     F.when(bottom < mode, F.sequence(mode - 1, bottom)).otherwise(none))

    def weigh(state: Column, k: Column) -> tuple[Column, Column, Column]:
        up = state["up"] * (marked - k + 1) * (drawn - k + 1) / F.greatest(k * (total - marked - drawn + k), F.lit(1))
        down = state["down"] * (k + 1) * (total - marked - drawn + k + 1) / F.greatest(
            (marked - k) * (drawn - k), F.lit(1))
        rises = k > mode
        return (F.when(rises, up).otherwise(state["up"]), F.when(rises, state["down"]).otherwise(down),
                F.when(rises, up).otherwise(down))

    def add(state: Column, k: Column) -> Column:
        up, down, weight = weigh(state, k)
        return F.struct(up.alias("up"), down.alias("down"), (state["sum"] + weight).alias("sum"))

    def pick(state: Column, k: Column) -> Column:
        up, down, weight = weigh(state, k)
        found = F.when(state["sum"] < state["goal"], k).otherwise(state["found"])
        return F.struct(up.alias("up"), down.alias("down"), (state["sum"] + weight).alias("sum"),
                        state["goal"].alias("goal"), found.alias("found"))

    one = F.lit(1.0)
    whole = F.aggregate(steps, F.struct(one.alias("up"), one.alias("down"), one.alias("sum")), add)["sum"]
    start = F.struct(one.alias("up"), one.alias("down"), one.alias("sum"), (chance * whole).alias("goal"),
                     mode.alias("found"))
    return F.aggregate(steps, start, pick)["found"]


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split block quotas (place, quota) among shards: a row (place, shard, blocks) each.

    Shards differ by one block in size at most, and each source's shares add up to its quota.
    """
    nodes = quotas.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "quota"))),
                                   lambda x: x["quota"]).alias("counts")).select(F.lit(0).cast("long").alias("shard"), "counts")
    for _ in range(levels):
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
        nodes = nodes.withColumn("total", total)
        start = F.struct(F.col("total").alias("rest"), F.floor(F.col("total") / 2).alias("draw"),
                         F.array().cast("array<long>").alias("left"))

        def draw(state: Column, marked: Column) -> Column:
            taken = _hypergeometric(state["rest"], marked, state["draw"],
                                    _uniform(F.lit(seed), F.col("shard"), F.size(state["left"]), F.lit(levels)))
            return F.struct((state["rest"] - marked).alias("rest"), taken.alias("taken"),
                            state["draw"].alias("draw"), state["left"].alias("left"))

        def step(state: Column, marked: Column) -> Column:
            # One-element transform: the draw is computed once and used three times.
            return F.transform(F.array(draw(state, marked)), lambda d: F.struct(
                d["rest"].alias("rest"), (d["draw"] - d["taken"]).alias("draw"),
                F.concat(d["left"], F.array(d["taken"])).alias("left")))[0]

        nodes = nodes.withColumn("left", F.explode(F.array(F.aggregate("counts", start, step)["left"])))
        right = F.zip_with("counts", "left", lambda a, b: a - b)
        nodes = nodes.select("shard", F.posexplode(F.array("left", right)).alias("side", "counts")).select(
            (2 * F.col("shard") + F.col("side")).alias("shard"), "counts")
    return nodes.select("shard", F.posexplode("counts").alias("place", "blocks"))


def shard_levels(words: int, shard_words: int = SHARD_WORDS) -> int:
    """Levels of the splitting tree that keep shards at ``shard_words`` words or fewer."""
    return max(LEAST_LEVELS, (-(-words // shard_words) - 1).bit_length())


def plan_mix(documents: DataFrame, repeats: int = MAX_REPEATS, shard_words: int = SHARD_WORDS, seed: int = 1) -> DataFrame:
    """How often and where each document enters the mix.

    Takes doc_id, text and source.  Returns doc_id, source, size (words), source_size, target
    and ``shards``, one entry per copy that the mix takes (empty: left out).  Null and blank
    texts have size 0 and a null source is a source of its own.  Rows with the same doc_id
    and source are taken alike.  The number of shards follows the number of words.  An empty
    table gives an empty plan.
    """
    shared_dir(documents.sparkSession)
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
        "long").alias("size")).checkpoint()
    targets = source_targets(sized, repeats).withColumn("place", F.row_number().over(
        Window.orderBy(F.col("source").isNull(), "source")) - 1)
    targets = targets.withColumns({
        "passes": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)})
    targets = targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).checkpoint()
    levels = shard_levels(targets.agg(F.sum("source_size")).first()[0] or 0, shard_words)
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS_PER_SHARD << levels)).alias("block")
    blocks = sized.groupBy("source", block).agg(F.sum("size").alias("words"))
    small = targets.withColumnRenamed("source", "name")
    draws = blocks.join(small, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "block", "words", "place", "passes", "rest",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))).alias("pass"))
    order = Window.partitionBy("place", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    draws = draws.select("*", F.row_number().over(order).alias("rank"), (
        F.sum("words").over(order) - F.col("words")).alias("before"))
    # The last pass takes blocks until the target is reached, the last of them in part.
    draws = draws.filter((F.col("pass") < F.col("passes")) | (F.col("before") < F.col("rest"))).withColumn(
        "room", F.when(F.col("pass") == F.col("passes"), F.col("rest") - F.col("before")))
    draws = draws.withColumn("position", F.row_number().over(Window.partitionBy("place").orderBy("pass", "rank"))).checkpoint()
    quotas = targets.join(draws.groupBy("place").agg(F.count("*").alias("quota")), "place", "left").select(
        "place", F.coalesce("quota", F.lit(0).cast("long")).alias("quota"))
    # A source's drawn blocks go to the shards in turn, as many to each as the tree says.
    until = F.sum("blocks").over(Window.partitionBy("place").orderBy("shard"))
    seats = split_quotas(quotas, levels, seed).withColumn("until", until).filter("blocks > 0").select(
        "place", F.col("shard").cast("int").alias("shard"),
        F.explode(F.sequence(F.col("until") - F.col("blocks") + 1, "until")).alias("position"))
    placed = draws.join(seats, ["place", "position"])
    taken = placed.groupBy("place", "block").agg(
        F.collect_list(F.when(F.col("room").isNull(), F.col("shard"))).alias("whole"),
        F.max(F.struct("room", "shard")).alias("part"))
    rows = sized.join(small, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", "place", block)
    rows = rows.join(taken, ["place", "block"], "left")
    within = Window.partitionBy("place", "block").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    middle = F.sum("size").over(within) - F.col("size") / 2
    return rows.select(
        "doc_id", "source", "size", "source_size", "target",
        F.concat(F.coalesce("whole", F.array().cast("array<int>")),
                 F.when(middle < F.col("part.room"), F.array("part.shard")).otherwise(
                     F.array().cast("array<int>"))).alias("shards"))


def mix_documents(documents: DataFrame, **options: int) -> DataFrame:
    """The mixed rows: all columns of the documents, repeated as planned, dealt by shard.

    Rows are shuffled within their shard.  A document that the mix leaves out doesn't appear.
    """
    plan = plan_mix(documents, **options).dropDuplicates(["doc_id", "source"])
    plan = plan.select(F.struct("doc_id", "source").alias("mix_key"), F.explode("shards").alias("mix_shard"))
    mixed = documents.select(F.struct("doc_id", "source").alias("mix_key"), F.struct(*(
        F.col(f"`{c}`") for c in documents.columns)).alias("mix_row")).join(plan, "mix_key")
    return mixed.repartition("mix_shard").sortWithinPartitions(
        "mix_shard", F.xxhash64("mix_shard", "mix_key")).select("mix_row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source; returns each one's size, its source's target and words taken."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
                       "source", "shards")
