"""Mixing sources to target weights.

Every source's documents fall into blocks by a random key, so that a
source's blocks stand in random order. Its target is met by whole passes over
the source and then by further blocks. What room is left for less than a block
is filled with single documents from there on, until none fits any more. A splitting tree deals the taken blocks to output shards: at each
node the quotas of all sources are halved by a multivariate hypergeometric
draw, as if all blocks were shuffled together, and every shard then takes its
own run of each source's blocks and shuffles within itself.

All of it runs as DataFrame expressions; only tables with a row per source or
block are shuffled or kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbridge.llm.work import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_DOCUMENTS = 256
BLOCKS_PER_SHARD = 16
SEED = 20240501


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (one row each: source, source_size) with ``target`` words.

    Weights go to the sources by code point, NULL last, and repeat. The
    targets share ``share`` times all words; none exceeds ``most`` times its
    source, and what is left over goes to the others by weight. With the
    sources ordered by how soon they fill up, each row's level is what a unit
    of weight would get if only the sources before it were full; the highest
    level is the true one.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("cap", most * F.col("source_size"))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    full = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everything) - full) / open_weight
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return rows.withColumn("target", F.least("cap", F.col("level") * F.col("weight")).cast("double")).drop("cap", "level", "weight")


def _uniform(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 52)) / float(1 << 52)


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``marked`` among ``total`` items fall into ``drawn`` drawn
    ones, by inversion at the uniform number ``u``.

    The sum runs over all counts within 30 standard deviations of the mean;
    the rest has no weight in double precision. Weights are logarithms until the
    heaviest is known, so that no number of items is too large.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = 30 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 2
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread)).cast("long")
    steps, zero = F.sequence(low, high), F.lit(0.0)

    def following(log: Column, x: Column) -> Column:
        more, fewer = (marked - x).cast("double") * (drawn - x), (x + 1).cast("double") * (total - marked - drawn + x + 1)
        return F.when(x < high, log + F.log(more / fewer)).otherwise(log).alias("log")

    heaviest = F.aggregate(
        steps, F.struct(zero.alias("log"), zero.alias("most")),
        lambda a, x: F.struct(following(a["log"], x), F.greatest(a["most"], a["log"]).alias("most")),
        lambda a: a["most"],
    )
    start = F.struct(zero.alias("log"), heaviest.alias("most"), zero.alias("sum"))
    whole = F.aggregate(
        steps, start,
        lambda a, x: F.struct(following(a["log"], x), a["most"].alias("most"), (a["sum"] + F.exp(a["log"] - a["most"])).alias("sum")),
        lambda a: F.struct(a["most"].alias("most"), (u * a["sum"]).alias("left")),
    )
    start = F.transform(F.array(whole), lambda w: F.struct(zero.alias("log"), w["most"].alias("most"), w["left"].alias("left"), low.alias("pick")))[0]
    return F.aggregate(
        steps, start,
        lambda a, x: F.struct(
            following(a["log"], x), a["most"].alias("most"), (a["left"] - F.exp(a["log"] - a["most"])).alias("left"),
            F.when(a["left"] >= 0, x).otherwise(a["pick"]).alias("pick"),
        ),
        lambda a: a["pick"],
    )


def split_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal block quotas to shards: shard, place (of the source), blocks.

    ``quotas`` is one row with the array ``blocks``, a number per source.
    ``shards`` is a power of two.
    """
    nodes = quotas.select(F.lit(0).alias("shard"), "blocks")
    for _ in range(shards.bit_length() - 1):
        total = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, n: a + n)
        nodes = nodes.withColumn("total", total)
        nodes = nodes.withColumn("half", F.floor((F.col("total") + F.col("shard") % 2) / 2))
        start = F.struct(F.expr("cast(array() as array<bigint>)").alias("taken"), F.col("total").alias("items"), F.col("half").alias("room"))

        def take(a: Column, n: Column) -> Column:
            x = hypergeometric(_uniform(F.col("total"), F.col("shard"), F.size(a["taken"])), a["items"], n, a["room"])
            return F.transform(F.array(x), lambda x: F.struct(F.concat(a["taken"], F.array(x)).alias("taken"), (a["items"] - n).alias("items"), (a["room"] - x).alias("room")))[0]

        nodes = nodes.withColumn("left", F.aggregate("blocks", start, take, lambda a: a["taken"]))
        right = F.zip_with("blocks", "left", lambda n, x: n - x)
        both = F.array(F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("blocks")), F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("blocks")))
        nodes = nodes.select(F.explode(both).alias("node")).select("node.*")
    return nodes.select("shard", F.posexplode("blocks").alias("place", "blocks"))


def _fill(docs: DataFrame, room: DataFrame) -> DataFrame:
    """Documents (place, block, size, key) for the ``room`` of each place, from
    block ``from_block`` on: place, block and the keys taken there.

    Documents longer than the room don't count. The others are taken block by
    block; in the block where the room runs out, longest first. That leaves less
    than half of the room, which later blocks fill in the same way, until it is
    used up or no document fits.
    """
    fitting = F.aggregate(
        F.sort_array(F.collect_list(F.struct("size", "key")), asc=False),
        F.struct(F.first("left").alias("left"), F.expr("cast(array() as array<bigint>)").alias("keys")),
        lambda a, d: F.when(d["size"] <= a["left"], F.struct((a["left"] - d["size"]).alias("left"), F.concat(a["keys"], F.array(d["key"])).alias("keys"))).otherwise(a),
    )
    earlier = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    filled = None
    while True:
        short = docs.join(room, "place").where("block >= from_block and size between 1 and room")
        words = short.groupBy("place", "block").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
        left = words.select("place", "block", (F.col("room") - F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("left")).where("left > 0")
        taken = short.join(left, ["place", "block"]).groupBy("place", "block").agg(fitting.alias("taken"))
        taken = stored(taken.select("place", "block", "taken.*"), "mix_filled")
        filled = taken if filled is None else filled.unionByName(taken)
        room = taken.groupBy("place").agg((F.max("block") + 1).alias("from_block"), F.max_by("left", "block").alias("room")).where("room > 0")
        if room.isEmpty():
            return filled.select("place", "block", "keys")


def place_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, shards: int | None = None,
) -> DataFrame:
    """Every document's part in the mix: ``row`` (all columns of ``docs``),
    size, source_size, target and ``copies``, an array with the output shard
    of each time the mix takes the document.

    Documents are taken whole, so a source comes as near its target as its
    short documents allow. ``shards`` is a power of two; by default it follows the
    number of documents. A NULL or empty text has size 0. A NULL source is a
    source of its own. Equal input gives an equal mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(
        F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), size.alias("size"),
        F.xxhash64(F.lit(SEED), F.col(id_col), F.col(text_col)).alias("key"),
    )
    slim = stored(sized.select("source", "size", "key"), "mix_sizes")
    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = source_targets(sources, weights, share, most).withColumn("n_blocks", F.ceil(F.col("documents") / BLOCK_DOCUMENTS))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy("source")) - 1)
    sources = stored(sources.withColumnRenamed("source", "of_source"), "mix_sources")
    if shards is None:
        shards = 1 << ((sources.agg(F.sum("n_blocks")).first()[0] or 0) // BLOCKS_PER_SHARD).bit_length()

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("block", F.pmod("key", "n_blocks"))

    # Whole passes, then blocks up to the target; single documents fill the rest.
    passes = F.when(F.col("source_size") > 0, F.floor((F.round("target")) / F.col("source_size"))).otherwise(0)
    earlier = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("words").over(earlier), F.lit(0))
    blocks = in_blocks(slim).groupBy("place", "block").agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    blocks = blocks.withColumn("passes", passes).withColumn("room", F.round("target") - F.col("passes") * F.col("source_size") - before)
    blocks = blocks.withColumn("passes", F.col("passes") + ((F.col("room") >= F.col("words")) & (F.col("room") > 0)).cast("long"))
    blocks = blocks.withColumn("room", F.when((F.col("room") > 0) & (F.col("room") < F.col("words")), F.col("room").cast("long")))
    blocks = stored(blocks.select("place", "block", "passes", "room"), "mix_blocks")
    last = _fill(in_blocks(slim).select("place", "block", "size", "key"), blocks.where("room is not null").select("place", F.col("block").alias("from_block"), "room"))
    blocks = blocks.drop("room").join(last.select("place", "block", F.lit(True).alias("partly")), ["place", "block"], "left").withColumn("partly", F.col("partly").isNotNull())

    turns = F.explode(F.sequence(F.lit(1), F.col("passes") + F.col("partly").cast("long")))
    slots = blocks.where(F.col("passes") + F.col("partly").cast("long") > 0).select("place", "block", "partly", "passes", turns.alias("turn"))
    slots = slots.withColumn("slot", F.row_number().over(Window.partitionBy("place").orderBy("turn", "block")))
    quotas = slots.groupBy("place").agg(F.count("*").alias("n"))
    quotas = sources.select("place").join(quotas, "place", "left").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n")))), lambda q: q["n"]).alias("blocks")
    )
    dealt = split_quotas(stored(quotas, "mix_quotas"), shards).withColumn("to", F.sum("blocks").over(Window.partitionBy("place").orderBy("shard")))
    dealt = stored(dealt.where("blocks > 0"), "mix_shards")
    dealt = dealt.select("place", "shard", F.explode(F.sequence(F.col("to") - F.col("blocks") + 1, F.col("to"))).alias("slot"))
    copies = slots.join(dealt, ["place", "slot"]).groupBy("place", "block").agg(
        F.array_sort(F.collect_list(F.struct("turn", "shard", (F.col("partly") & (F.col("turn") > F.col("passes"))).alias("partly")))).alias("turns")
    )
    plan = stored(copies.join(last, ["place", "block"], "left"), "mix_plan").withColumnRenamed("place", "at_place").withColumnRenamed("block", "at_block")
    placed = in_blocks(sized).join(plan, (F.col("place") == F.col("at_place")) & (F.col("block") == F.col("at_block")), "left")
    chosen = F.coalesce(F.array_contains("keys", F.col("key")), F.lit(False))
    taken = F.transform(F.filter("turns", lambda t: ~t["partly"] | chosen), lambda t: t["shard"])
    return placed.select("row", "size", "source_size", "target", F.coalesce(taken, F.expr("cast(array() as array<int>)")).alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document
    is taken, one shard after the other and shuffled within each."""
    placed = place_documents(docs, **options).select("row", F.posexplode("copies").alias("nth", "shard"))
    order = F.xxhash64(F.lit(SEED), "nth", "row")
    dealt = placed.withColumn("order", order).repartition("shard").sortWithinPartitions("shard", "order")
    return dealt.select(*[F.col(f"row.`{c}`") for c in docs.columns])


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words the standing mix takes of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    placed = place_documents(docs)
    return placed.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"))
