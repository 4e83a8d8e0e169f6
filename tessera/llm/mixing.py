"""Mixing sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEEDS = 32
BROADCAST_SOURCES = 50_000


def count_words(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _draw(id_column: str, seed: Column | int) -> Column:
    """A number in [0, 1) that depends on the id and the seed alone."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.shiftrightunsigned(F.xxhash64(F.col(id_column), seed.cast("int")), 11) / F.lit(float(1 << 53))


def _copies(rate: Column, draw: Column) -> Column:
    """floor(rate) copies, and one more with the probability of the fraction."""
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")


def plan_sources(sized: DataFrame, id_column: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """One row for each source: ``source_size``, ``target``, repetition ``rate`` and the ``seed`` of its draws.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on again.  They
    share the size of the whole by weight, but none takes more than three times its
    own size; what it can't take goes to the others by weight.  With the sources
    ordered by how early they reach that limit, running sums give the common
    level below it without a loop.  Of 32 seeds a source has the one whose
    draws bring it nearest to its target.
    """
    totals = sized.groupBy(F.col(source).alias("of_source")).agg(F.sum(size).cast("double").alias("source_size"))
    # From here on there is one row for each source, not for each document.
    place = F.row_number().over(Window.orderBy(F.col("of_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * MAX_REPEATS
    early = Window.orderBy(limit / F.col("weight"), F.col("of_source").asc_nulls_last())
    before, after = early.rowsBetween(Window.unboundedPreceding, -1), early.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    # The level rises while sources reach their limit and falls after that, so the highest one holds.
    target = F.least(limit, F.max("level").over(Window.partitionBy()) * F.col("weight"))
    rates = (
        totals.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("target", target)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .select("of_source", "source_size", "target", "rate")
    )
    rates = saved(rates, "mix-rates")
    drawn = with_plan(sized, rates, source)
    sums = [F.sum(F.col(size) * _copies(F.col("rate"), _draw(id_column, s))).alias(f"s{s}") for s in range(SEEDS)]
    tried = drawn.groupBy("of_source", "target").agg(*sums)
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    )["seed"]
    seeds = tried.select(F.col("of_source").alias("seed_of"), nearest.alias("seed"))
    planned = rates.join(seeds, F.col("of_source").eqNullSafe(F.col("seed_of"))).drop("seed_of")
    return saved(planned.withColumn("source_size", F.col("source_size").cast("bigint")), "mix-plan")


def with_plan(rows: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Add the plan's columns to every row; the plan is broadcast while it has few sources."""
    small = plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(plan) if small else plan, F.col(source).eqNullSafe(F.col("of_source")))


def mix(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``id_column``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` for every document.

    Null and empty texts have size 0 and take nothing.  Rows with one id and
    source are taken equally often.
    """
    sized = saved(docs.select(id_column, source, count_words(text).alias("size")), "mix-sizes")
    copies = _copies(F.col("rate"), _draw(id_column, F.col("seed")))
    return with_plan(sized, plan_sources(sized, id_column, source), source).select(
        id_column, "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def emit_mix(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: every document as often as its source's rate and its own draw say, all columns unchanged."""
    sized = saved(docs.select(id_column, source, count_words(text).alias("size")), "mix-sizes")
    plan = plan_sources(sized, id_column, source).select("of_source", "rate", "seed").withColumnsRenamed(
        {"of_source": "_of_", "rate": "_rate_", "seed": "_seed_"}
    )
    small = plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rows = docs.join(F.broadcast(plan) if small else plan, F.col(source).eqNullSafe(F.col("_of_")))
    copies = _copies(F.col("_rate_"), _draw(id_column, F.col("_seed_"))).cast("int")
    repeated = rows.withColumn("_copy_", F.explode(F.array_repeat(F.lit(0), copies)))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
