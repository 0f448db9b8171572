"""Interleaving sources so that every part of the order keeps their target weights.

Each source's texts are put in a random order and cut into blocks of equal size.  Time runs in
slots of one block.  Block ``i`` of a source with weight ``w`` may run from slot ``floor(i / w)``, its
release, and must run before ``ceil((i + 1) / w)``, its deadline.  In each slot, the released block with
the earliest deadline runs.  That meets every deadline when the weights sum to 1, so at any time each
source is less than one block away from its share.

Weights are never rounded, so this holds however many blocks there are and however small a source is.
Blocks are scheduled one after the other, from the sources' sizes alone: no text takes part in it.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.llm.tables import keep, read_corpus

BLOCK_CHARS = 100_000

# Blocks whose slots are gathered in one array, and such arrays in one stored row.
CYCLE_SLOTS = 500
STORED_CYCLES = 400

# Rows that are put in order in one group, on average.
GROUP_ROWS = 20_000

# Exponent on each source's size for its default weight: 1 keeps the proportions, 0 makes all equal.
TEMPERATURE = 0.5


def block_release(block: Column, weight: Column) -> Column:
    """First slot in which a source's block may run; quotients next to a whole number count as that number."""
    return F.floor(block / weight * (1 + 1e-14))


def block_deadline(block: Column, weight: Column) -> Column:
    """Slot before which a source's block must run."""
    return F.ceil((block + 1) / weight * (1 - 1e-14))


def schedule_blocks(sources: DataFrame, cycle_slots: int = CYCLE_SLOTS) -> DataFrame:
    """(source, block, slot) of every block of ``sources`` (source, weight, blocks), whose weights sum to 1.

    Earliest deadline first among released blocks.  Equal deadlines go to the alphabetically first
    source.  A slot stays empty if no block is released.  ``cycle_slots`` only bounds the arrays.
    """
    def waiting(done: Column, source: Column) -> Column:
        left = done < source["blocks"]
        return F.struct(done.alias("block"), F.when(left, block_release(done, source["weight"])).alias("release"),
                        F.when(left, block_deadline(done, source["weight"])).alias("deadline"))

    def run(state: Column, _: Column) -> Column:
        # The earliest slot that a block can have; of the blocks that can have it, the most urgent.
        first = F.array_min(F.transform(state["next"], lambda x, i: F.when(x["release"].isNotNull(), F.struct(
            F.greatest(x["release"], state["slot"]).alias("slot"), x["deadline"], i.alias("number"), x["block"].alias("block")))))
        # An array of one, so that it is computed once and not again for every source.
        return F.get(F.transform(F.array(first), lambda f: F.struct(
            F.transform(state["next"], lambda x, i: F.when(
                i == f["number"], waiting(x["block"] + 1, F.get("sources", i))).otherwise(x)).alias("next"),
            (f["slot"] + 1).alias("slot"),
            F.concat(state["order"], F.array(F.struct(f["number"], f["block"], f["slot"]))).alias("order"))), 0)

    def cycle(state: Column, number: Column) -> Column:
        steps = F.sequence(F.lit(1).cast("long"), F.least(F.lit(cycle_slots), F.col("total") - number * cycle_slots))
        begin = F.struct(state["next"], state["slot"], F.array().cast(order).alias("order"))
        return F.get(F.transform(F.array(F.aggregate(steps, begin, run)), lambda s: F.struct(
            s["next"], s["slot"], F.concat(state["orders"], F.array(s["order"])).alias("orders"))), 0)

    order = "array<struct<number: int, block: long, slot: long>>"
    known = F.array_sort(F.collect_list(F.struct("source", "weight", "blocks")))
    state = sources.agg(known.alias("sources"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("total"))
    state = state.select("sources", "total", F.transform("sources", lambda s: waiting(F.lit(0).cast("long"), s)).alias("next"),
                         F.lit(0).cast("long").alias("slot"))
    total = state.first()["total"]
    found = None
    for first in range(0, max(ceil(total / cycle_slots), 1), STORED_CYCLES):
        last = min(first + STORED_CYCLES, ceil(total / cycle_slots)) - 1
        numbers = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")) if total else F.array().cast("array<long>")
        begin = F.struct("next", "slot", F.array().cast(f"array<{order}>").alias("orders"))
        state = keep(state.select("sources", "total", F.aggregate(numbers, begin, cycle).alias("state"))
                     .select("sources", "total", "state.*"), "mix-schedule")
        part = state.select("sources", F.explode(F.flatten("orders")).alias("s")).select(
            F.get("sources", "s.number")["source"].alias("source"), "s.block", "s.slot")
        found = part if found is None else found.union(part)
    return found


def interleave_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_column: str = "doc_id",
                       source_column: str = "source", text_column: str = "text",
                       block_chars: int = BLOCK_CHARS, cycle_slots: int = CYCLE_SLOTS) -> DataFrame:
    """``docs`` with the place of each row in the mix; to read it in order, sort by ``mix_slot``, ``mix_place``.

    * ``mix_slot``: the slot of the row's block, from 0; ``mix_release`` and ``mix_deadline`` bound it
    * ``mix_place``: the row's place among its source's rows, from 1

    Weights are shares of characters by source.  By default they grow with the root of a source's
    size, which lifts small sources.  Every row gets one place.  When a source runs out, its slots stay
    empty and the others keep their proportions.  With given weights, rows of other sources stay too,
    but their slots are NULL.

    A NULL source counts as the source ``""``.  A NULL or empty text takes no room.  A text belongs to the
    block where it starts, also if it is longer than a block.  Columns of ``docs`` with the names
    above are replaced.
    """
    docs = docs.drop("mix_slot", "mix_place", "mix_release", "mix_deadline")
    # A source's order is that of a hash, whose first bits cut it into groups of bounded size.  The text
    # takes part in it, so that rows without an id are spread, too.
    bits = ceil(log2(max(docs.count() / GROUP_ROWS, 1)))
    order = F.xxhash64(id_column, text_column, F.lit(17))
    row = docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce(source_column, F.lit("")).alias("source"), order.alias("order"),
        (F.shiftrightunsigned(order, 64 - bits) if bits else F.lit(0).cast("long")).alias("part"),
        F.coalesce(F.length(text_column), F.lit(0)).cast("long").alias("chars"))
    parts = keep(row.groupBy("source", "part").agg(F.sum("chars").alias("chars"), F.count("*").alias("rows")), "mix-parts")
    sizes = parts.groupBy("source").agg(F.sum("chars").alias("chars"))
    if weights is None:
        target = sizes.select("source", F.pow(F.col("chars") + 1, F.lit(TEMPERATURE)).alias("weight"))
    else:
        target = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "source string, weight double").where("weight > 0")
    target = target.join(F.broadcast(target.agg(F.sum("weight").alias("total")))).select(
        "source", (F.col("weight") / F.col("total")).alias("weight"))
    # A text without characters may start where its source's last block ends, so there is one more.
    sources = keep(sizes.join(target, "source").select(
        "source", "weight", (F.floor(F.col("chars") / block_chars) + 1).alias("blocks")), "mix-sources")

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parts.select("source", "part", "chars", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("chars_ahead"),
                         F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_ahead"))
    first = F.floor(F.col("chars_ahead") / block_chars)
    last = F.floor((F.col("chars_ahead") + F.col("chars")) / block_chars)
    slots = (ahead.select("source", "part", F.explode(F.sequence(first, last)).alias("block"))
             .join(schedule_blocks(sources, cycle_slots), ["source", "block"]).groupBy("source", "part")
             .agg(F.array_sort(F.collect_list(F.struct("block", "slot")))["slot"].alias("slots")))
    ahead = keep(ahead.withColumn("first_block", first).drop("chars").join(slots, ["source", "part"], "left")
                 .join(sources.select("source", "weight"), "source", "left"), "mix-slots")
    so_far = Window.partitionBy("source", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    placed = (row.withColumn("start", F.sum("chars").over(so_far) - F.col("chars"))
              .withColumn("place", F.row_number().over(so_far)).join(ahead, ["source", "part"])
              .withColumn("block", F.floor((F.col("start") + F.col("chars_ahead")) / block_chars)))
    block, weight = F.col("block"), F.col("weight")
    return placed.select(
        "row.*", F.get("slots", (block - F.col("first_block")).cast("int")).alias("mix_slot"),
        (F.col("place") + F.col("rows_ahead")).alias("mix_place"),
        block_release(block, weight).alias("mix_release"), block_deadline(block, weight).alias("mix_deadline"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their place in a mix of their sources."""
    return interleave_sources(read_corpus(spark, root, "documents"))
