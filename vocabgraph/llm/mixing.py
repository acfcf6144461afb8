"""Mixing of sources to target weights by Sainte-Lague apportionment.

A source's documents are dealt into shards by a seeded hash and laid end to end in a seeded
order; a shard is a circle of words cut into blocks of equal length. Blocks are seats: the
highest quotients weight / (2 k - 1) win them, first among the sources by their targets, then
among the shards of each source by their words. Each shard takes its quota from a seeded
block onward, going round more than once where the source is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored, word_count

#: Documents are hashed into so many buckets; a shard is a range of buckets of one source.
BUCKETS = 16384


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeat: float) -> DataFrame:
    """Add ``target`` to (source, source_size). Sources in code-point order, null last, take the
    weights in turn. Together the targets make ``share`` of all words; a target stops at
    ``repeat`` times its source's size, and the rest is shared by weight among the others."""
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(repeat))
    # A source is at its limit if the words left by those with a lower limit per weight exceed it.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)

    def lower(column: str) -> Column:
        return F.coalesce(F.sum(column).over(by_limit), F.lit(0.0))

    full = F.col("limit") <= F.col("left_words") / F.col("left_weight") * F.col("weight")
    open_words = F.col("words") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(everything)
    return (
        sizes.withColumns({"place": place, "weight": weight, "limit": limit})
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumns({"left_words": F.col("words") - lower("limit"),
                      "left_weight": F.sum("weight").over(everything) - lower("weight")})
        .withColumn("target", F.when(full, F.col("limit")).otherwise(open_words / open_weight * F.col("weight")))
        .select("source", "source_size", "target")
    )


def apportion(parties: DataFrame, group: list[str], weight: str, seats: Column, limit: str, quota: str) -> DataFrame:
    """Add ``quota``: the seats each party wins by the highest quotients weight / (2 k - 1) of its
    group, ``limit`` at most. ``seats`` is the group's number of seats.

    A party is sure of its proportional share but for a few seats, so only the quotients around
    that share are ranked: the rows made are in proportion to the parties, not to the seats."""
    whole = Window.partitionBy(*group)
    share = F.col(weight) / F.greatest(F.sum(weight).over(whole), F.lit(1e-9))
    slack = F.ceil(share * F.count("*").over(whole)) + 2
    sure = F.greatest(F.lit(0), F.least(F.col(limit), F.floor(share * F.col("__seats"))) - slack).cast("long")
    known = parties.withColumn("__seats", seats).withColumns({"__sure": sure, "__slack": slack})
    known = known.withColumn("__left", F.col("__seats") - F.sum("__sure").over(whole))
    last = F.least(F.col(limit), F.col("__sure") + 3 * F.col("__slack")).cast("long")
    options = known.withColumn("__seat", F.explode_outer(
        F.when(last > F.col("__sure"), F.sequence(F.col("__sure") + 1, last))))
    quotient = F.col(weight) / (2 * F.col("__seat") - 1)
    ranked = Window.partitionBy(*group).orderBy(quotient.desc_nulls_last(), *parties.columns)
    won = (F.row_number().over(ranked) <= F.col("__left")) & F.col("__seat").isNotNull()
    return options.withColumn("__won", won.cast("long")).groupBy(*parties.columns, "__sure").agg(
        F.sum("__won").alias("__won")).withColumn(quota, F.col("__sure") + F.col("__won")).drop("__sure", "__won")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeat: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17, block_words: int | None = None, shard_words: int = 2_000_000) -> DataFrame:
    """All rows and columns plus ``size`` (words), ``source_size``, ``target`` (words of the
    source in the mix) and ``taken`` (words of this document in the mix, repeats counted).

    ``taken`` is at most ``repeat`` times ``size``, rounded up. The same rows give the same mix. A
    null source is a source of its own; texts that are null or without words count 0 and are
    never taken. ``block_words`` defaults to a thousandth of the smallest target, from 1 to 1024
    words. Input columns named like a new one are replaced.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(id_col))
    words = docs.withColumns({"size": word_count(text_col), "__hash": hashed, "__source": F.col(source_col)})
    words = words.withColumn("__bucket", F.pmod("__hash", F.lit(BUCKETS)))
    buckets = stored(words.groupBy(F.col("__source").alias("source"), F.col("__bucket").alias("bucket"))
                     .agg(F.sum("size").alias("words")), "mix-buckets")
    sources = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, repeat)
    block = F.lit(block_words) if block_words else F.greatest(F.lit(1), F.least(F.lit(1024), F.floor(
        F.min(F.when(F.col("target") > 0, F.col("target"))).over(Window.partitionBy()) / 1000)))
    sources = sources.withColumn("block", F.coalesce(block, F.lit(1)).cast("long"))
    sources = sources.withColumn("most", F.floor(F.col("source_size") * repeat / F.col("block")))
    seats = F.round(F.sum("target").over(Window.partitionBy()) / F.col("block")).cast("long")
    sources = apportion(sources, [], "target", seats, "most", "source_blocks").withColumn(
        "shards", F.least(F.lit(BUCKETS), F.ceil(F.col("source_size") / shard_words)))
    shard = F.floor(F.col("bucket") * F.col("shards") / BUCKETS)
    shards = (
        buckets.join(sources, buckets["source"].eqNullSafe(sources["source"])).drop(buckets["source"])
        .groupBy(*sources.columns, shard.alias("shard")).agg(F.sum("words").alias("length"))
        .withColumn("most", F.floor(F.col("length") * repeat / F.col("block")))
    )
    plan = stored(apportion(shards, ["source"], "length", F.col("source_blocks"), "most", "quota").select(
        F.struct("source").alias("__key"), "shards", F.col("shard").alias("__shard"), "source_size", "target", "length",
        (F.col("quota") * F.col("block")).alias("wanted"),
        (F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.greatest(F.lit(1), F.floor(F.col("length") / F.col("block"))))
         * F.col("block")).alias("start"),
    ), "mix-plan")
    dealt = words.drop("source_size", "target", "taken").withColumn("__key", F.struct(F.col("__source").alias("source")))
    number = plan.select("__key", "shards").distinct()
    dealt = dealt.join(number, "__key").withColumn(
        "__shard", F.floor(F.col("__bucket") * F.col("shards") / BUCKETS)).drop("shards")
    return _take(dealt.join(plan.drop("shards"), ["__key", "__shard"]), id_col).select(
        *[c for c in docs.columns if c not in ("size", "source_size", "target", "taken")],
        "size", "source_size", "target", "taken")


def _take(rows: DataFrame, id_col: str) -> DataFrame:
    """Add ``taken``: how often the words ``wanted`` from ``start`` onward, round and round the
    shard's ``length`` words, cover the words of each document."""
    order = Window.partitionBy("__key", "__shard").orderBy("__hash", id_col, "size").rowsBetween(
        Window.unboundedPreceding, 0)
    end = F.sum("size").over(order)
    rounds = F.floor(F.col("wanted") / F.greatest("length", F.lit(1)))
    stop = F.col("start") + F.col("wanted") - rounds * F.col("length")

    def covered(a: Column, b: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("__end"), b) - F.greatest(F.col("__end") - F.col("size"), a))

    return rows.withColumn("__end", end).withColumn(
        "taken", (rounds * F.col("size") + covered(F.col("start"), stop)
                  + covered(F.lit(0), stop - F.col("length"))).cast("long"))


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself, in whole documents with the columns of ``docs``: each as often as the mix
    takes its words, to the nearest whole copy. Documents without words are not in it."""
    mixed = mix_sources(docs.select(F.struct("*").alias("row"), *[
        F.col(options.get(name, default)).alias(default) for name, default in (("id_col", "doc_id"), ("source_col", "source"))
    ], F.col(text_col).alias("text")), **{k: v for k, v in options.items() if k not in ("id_col", "source_col")})
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
