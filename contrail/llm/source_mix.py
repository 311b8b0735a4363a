"""Mix sources by weight into shards of equal make-up.

A hash gives each document a place in its source, and the first bits of that place its block.  The mix
takes a source's documents in that order, round after round, until the source's target is met; the last
one is cut.  The blocks taken are then split among the output shards by a binary tree: at each node the
left half draws its share at random from the blocks of all sources together, and none is put back.  So
every shard has nearly the same make-up, and no block is handed out twice.  Only the small table of
blocks takes part in this; documents look up what became of their block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.lookup import small_result

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
BLOCK_BITS = 10  # at most 1,024 blocks in a source

_NONE_LAST = F.asc_nulls_last


def word_count(text: Column) -> Column:
    """Number of words that ASCII blanks part; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, share: float = SHARE, most: float = MOST,
            weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add each source's ``target`` to (source, source_size).

    Sources in order of their names, null last, weigh ``weights`` in turn and share ``share`` times all
    words.  None gets more than ``most`` times its own; the others share what is left over by weight.
    """
    place = F.row_number().over(Window.orderBy(_NONE_LAST("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    known = sizes.select("*", weight.alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("cap"))
    # Those with the lowest cap for their weight reach it first; the rest share what these leave.
    before = (Window.orderBy(F.col("cap") / F.col("weight"), _NONE_LAST("source"))
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy()
    words_left = F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = known.select("*", (words_left / weight_left).alias("level"))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(whole)
    return levels.select(*sizes.columns, F.coalesce(F.least("cap", level * F.col("weight")), "cap").alias("target"))


def _drawn(quotas: Column, node: Column, seed: int) -> Column:
    """How many of each source's blocks go to the left half of a node that holds ``quotas``.

    Goes through all blocks once and takes each with the chance of those still wanted among those still
    to come, which makes every choice of half the blocks equally likely.
    """
    def source(state: Column, quota: Column) -> Column:
        def block(inner: Column, number: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), node, inner["left"]), inner["left"])
            taken = (chance < inner["wanted"]).cast("long")
            return F.struct((inner["left"] - 1).alias("left"), (inner["wanted"] - taken).alias("wanted"),
                            (inner["taken"] + taken).alias("taken"))

        start = F.struct(state["left"].alias("left"), state["wanted"].alias("wanted"), F.lit(0).cast("long").alias("taken"))
        blocks = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
        end = F.aggregate(blocks, start, block)
        return F.transform(F.array(end), lambda e: F.struct(
            e["left"].alias("left"), e["wanted"].alias("wanted"),
            F.concat(state["drawn"], F.array(e["taken"])).alias("drawn")))[0]

    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(total.alias("left"), F.floor(total / 2).cast("long").alias("wanted"),
                     F.array().cast("array<bigint>").alias("drawn"))
    return F.aggregate(quotas, start, source)["drawn"]


def shard_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split (source, quota) among ``2 ** levels`` shards: rows (source, shard, quota)."""
    listed = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "quota")))
    nodes = quotas.agg(listed.alias("all")).select(
        F.col("all.source").alias("sources"), F.col("all.quota").alias("quotas"), F.lit(1).alias("node"))
    for _ in range(levels):
        halves = nodes.withColumn("drawn", _drawn(F.col("quotas"), F.col("node"), seed))
        rest = F.zip_with("quotas", "drawn", lambda q, d: q - d)
        nodes = halves.select("sources", F.inline(F.array(
            F.struct(F.col("drawn").alias("quotas"), (F.col("node") * 2).alias("node")),
            F.struct(rest.alias("quotas"), (F.col("node") * 2 + 1).alias("node")))))
    return nodes.select((F.col("node") - 2**levels).alias("shard"), F.inline(F.arrays_zip("sources", "quotas"))).select(
        F.col("sources").alias("source"), "shard", F.col("quotas").alias("quota"))


def mix(docs: DataFrame, share: float = SHARE, most: float = MOST, weights: tuple[int, ...] = WEIGHTS,
        levels: int = 6, seed: int = 1) -> DataFrame:
    """Draw a mix from (doc_id, text, source) and deal it to ``2 ** levels`` shards.

    Returns doc_id, text, source, size, source_size, target and ``draws``, an array of (shard, words): the
    mix takes that many words from the start of the text for that shard.  Every row of ``docs`` appears
    once, also if the mix takes nothing of it.  The same rows give the same mix in any order.  Rows that
    share an id and a size, or have none, are treated alike.  A null text is empty, a null source is a source.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = docs.select("doc_id", "text", "source", word_count(F.col("text")).alias("size")).select(
        "*", place.alias("place"), F.shiftrightunsigned(place, 64 - BLOCK_BITS).cast("int").alias("block"))
    blocks = small_result(sized.groupBy("source", "block").agg(F.sum("size").alias("words")))
    wanted = targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), share, most, weights)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    wanted = wanted.select("*", rounds.alias("rounds")).select(
        "*", (F.floor("target").cast("long") - F.col("rounds") * F.col("source_size")).alias("rest"))

    # The last round stops within one block of each source.
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = _same_source(blocks.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))), wanted)
    placed = small_result(placed.select(
        "source", "block", "source_size", "target", "rounds", (F.col("rest") - F.col("before")).alias("rest"),
        ((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))).alias("partly"),
        (F.col("before") < F.col("rest")).alias("in_last")))
    edge = placed.where("partly").select("source", "block", "rest")
    near_edge = _same_source(sized, edge, "block").groupBy("source", "place").agg(
        F.sum("size").alias("words"), F.first("rest").alias("rest"))
    before = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (near_edge.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .where("before <= rest and before + words > rest")
            .select("source", F.col("place").alias("cut"), (F.col("rest") - F.col("before")).alias("cut_words"),
                    F.col("words").alias("cut_size")))

    # One entry for each time that a block is taken, dealt to shards in a random order.
    times = F.col("rounds") + F.col("in_last").cast("long")
    copies = placed.where(times > 0).select(
        "source", "block", F.explode(F.sequence(F.lit(1).cast("long"), times)).alias("round"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block", "round"), "block", "round")
    copies = copies.withColumn("turn", F.row_number().over(order).cast("long"))
    quotas = shard_quotas(copies.groupBy("source").agg(F.count(F.lit(1)).alias("quota")), levels, seed)
    until = Window.partitionBy("source").orderBy("shard")
    last = F.sum("quota").over(until)
    turns = quotas.select("source", "shard", "quota", last.alias("last")).where("quota > 0").select(
        "source", "shard", F.explode(F.sequence(F.col("last") - F.col("quota") + 1, F.col("last"))).alias("turn"))
    dealt = (_same_source(copies, turns, "turn").groupBy("source", "block")
             .agg(F.array_sort(F.collect_list(F.struct("round", "shard"))).alias("shards")))
    fate = _same_source(_same_source(placed, cuts, how="left"), dealt, "block", how="left")

    in_rest = (F.when(~F.col("partly") | (F.col("place") < F.col("cut")), F.col("size"))
               .when(F.col("place") == F.col("cut"), F.expr(
                   "cast(cast(size as decimal(19, 0)) * cut_words div cut_size as long)"))
               .otherwise(F.lit(0).cast("long")))
    draws = F.filter(F.transform(F.coalesce("shards", F.array().cast("array<struct<round:bigint,shard:int>>")), lambda s: F.struct(
        s["shard"].alias("shard"), F.when(s["round"] > F.col("rounds"), in_rest).otherwise(F.col("size")).alias("words"))),
        lambda d: d["words"] > 0)
    return _same_source(sized, small_result(fate.drop("before")), "block").select(
        "doc_id", "text", "source", "size", "source_size", "target", draws.alias("draws"))


def _same_source(left: DataFrame, right: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null, and on the columns in ``also``."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in ("source", *also)})
    same = left["source"].eqNullSafe(renamed["_source"])
    for c in also:
        same = same & (left[c] == renamed[f"_{c}"])
    return left.join(renamed, same, how).drop(*[f"_{c}" for c in ("source", *also)])


def shards(mixed: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: rows (shard, doc_id, text), each shard in one partition and in random order.

    A shard must fit one task's disk, so larger mixes need more ``levels``.
    """
    words = F.regexp_extract_all("text", F.lit(r"[ \t-\r]*+[^ \t-\r]++"), F.lit(0))
    whole = F.col("draw.words") == F.col("size")
    text = F.when(whole, F.col("text")).otherwise(F.array_join(F.slice(words, 1, F.col("draw.words").cast("int")), ""))
    drawn = mixed.select("doc_id", "text", "size", F.posexplode("draws").alias("turn", "draw"))
    return (drawn.select("draw.shard", "doc_id", text.alias("text"), F.xxhash64(F.lit(seed), "turn", "doc_id").alias("_order"))
            .repartition("shard").sortWithinPartitions("shard", "_order").drop("_order"))
