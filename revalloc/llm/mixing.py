"""Interleave sources at target weights with a proportionally fair schedule.

A source with share s of a cycle of Q slots must get its k-th block (k from 0)
in a slot from floor(k Q / s) to ceil((k + 1) Q / s) - 1. Of the blocks already
released, the one with the earliest deadline goes next. As the shares fill the
cycle exactly, every deadline holds, and at no point has a source more than one
block too many or too few. The schedule repeats after each cycle, so it is made
once for Q slots, and every document finds its place by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revalloc.llm.numbering import number_within

# Slots in a cycle: targets are held as whole shares of it.
CYCLE = 1000
# Documents in a block, the unit that the schedule hands out.
BLOCK = 16


def tempered_targets(docs: DataFrame, temperature: float = 0.7) -> DataFrame:
    """(source, weight) with weight = row count to the power ``temperature``."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(temperature)).alias("weight"))


def cycle_shares(targets: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """Turn (source, weight) into whole shares that add up to the cycle.

    Every source has one share at least; the rest goes by weight and largest
    remainder. With over half as many sources as slots the cycle doubles them.
    """
    every = Window.partitionBy(F.lit(1))
    ranked = every.orderBy(F.desc(F.col("_exact") - F.floor("_exact")), "source")
    return (
        targets.withColumn("_sources", F.count(F.lit(1)).over(every))
        .withColumn("cycle", F.greatest(F.lit(cycle), F.col("_sources") * 2).cast("int"))
        .withColumn("_exact", F.col("weight") / F.sum("weight").over(every) * (F.col("cycle") - F.col("_sources")))
        .withColumn("_left", F.col("cycle") - F.col("_sources") - F.sum(F.floor("_exact")).over(every))
        .withColumn("share", (1 + F.floor("_exact") + (F.row_number().over(ranked) <= F.col("_left")).cast("int")).cast("int"))
        .select("source", "share", "cycle")
    )


def fair_cycle(shares: DataFrame) -> DataFrame:
    """The slots of one cycle: (source, share, cycle, turn, slot), one row per slot.

    Slots are filled in order from a queue of the blocks released so far. What this takes
    follows the number of sources times the slots, not the documents: thousands of sources are fine.
    """
    turns = shares.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("share") - 1)))
    release = F.floor(F.col("turn") * F.col("cycle") / F.col("share"))
    deadline = F.ceil((F.col("turn") + 1) * F.col("cycle") / F.col("share"))
    block = F.struct(deadline.alias("deadline"), "source", "turn", "share", "cycle")
    released = turns.groupBy(release.cast("int").alias("slot")).agg(F.collect_list(block).alias("blocks"))
    slots = shares.agg(F.max("cycle").alias("n")).where("n is not null").select(F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("slot"))
    blocks = released.schema["blocks"].dataType
    none = F.array().cast(blocks)
    every = slots.join(released, "slot", "left").agg(
        F.array_sort(F.collect_list(F.struct("slot", F.coalesce("blocks", none).alias("blocks")))).alias("slots"))

    def step(state, slot):
        waiting = F.concat(state["waiting"], slot["blocks"])
        next_ = F.array_min(waiting)
        return F.struct(F.array_remove(waiting, next_).alias("waiting"), F.concat(state["order"], F.array(next_)).alias("order"))

    start = F.struct(none.alias("waiting"), none.alias("order"))
    order = F.aggregate("slots", start, step, lambda state: state["order"])
    return every.select(F.posexplode(order).alias("slot", "b")).select("b.source", "b.share", "b.cycle", "b.turn", "slot")


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, cycle: int = CYCLE, block: int = BLOCK) -> DataFrame:
    """Per document: ``row`` with all its columns, ``slot`` (its block's turn in the mix) and ``position``.

    Reading by position follows the targets until a source has no documents left;
    its later slots stay empty and the others go on in proportion. No document is
    dropped or repeated. Within a source the order is a hash of doc_id. A null
    source is a source of its own. Documents whose source has no target come with a
    null slot and position. An empty table gives an empty one.
    """
    schedule = fair_cycle(cycle_shares(tempered_targets(docs) if targets is None else targets, cycle))
    packed = docs.select("doc_id", "source", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    keyed = packed.withColumn("order", F.xxhash64("doc_id"))
    numbered = number_within(keyed, "source", F.col("doc_id"), ["order", "doc_id"], "number")
    shares = schedule.where("turn = 0").select(F.col("source").alias("of"), "share", "cycle")
    slots = schedule.select(F.col("source").alias("for"), "turn", F.col("slot").alias("start"))
    nth = F.floor(F.col("number") / block)
    # Both tables have a row per slot of the cycle at most, whatever the number of documents.
    return (
        numbered.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("next", F.pmod(nth, F.col("share")))
        .join(F.broadcast(slots), F.col("source").eqNullSafe(F.col("for")) & (F.col("next") == F.col("turn")), "left")
        .withColumn("slot", F.floor(nth / F.col("share")) * F.col("cycle") + F.col("start"))
        .select("row", "slot", (F.col("slot") * block + F.pmod(F.col("number"), F.lit(block))).alias("position"))
    )
