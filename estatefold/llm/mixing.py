"""Mix sources to target weights by repeating or thinning their documents.

A source's repetition rate is its target divided by its size. Each of its documents is taken
floor(rate) times, and once more with a probability of the rate's fraction, drawn from a hash
of the document's id and a seed. Sources are weighed in the order of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatefold.llm.workspace import Workspace

WEIGHTS = (1, 2, 3)
"""Weights of the sources in code-point order, repeating; the NULL source comes last."""
MOST_REPEATS = 3
"""A source's target stops at so many times its size; the other sources share the excess."""
SEEDS = 16
"""Draws that are tried for each source; the one whose total comes nearest the target is used."""


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words of the text; a NULL text has none."""
    words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", F.coalesce(words.cast("long"), F.lit(0)).alias("size"))


def _copies(rate: Column, seed: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _weighed(sources: DataFrame, weights: tuple[int, ...], work: Workspace) -> DataFrame:
    """Add each source's weight, from its position among all names.

    Sources are sorted over many tasks; only the row counts of these reach the driver.
    """
    row = F.monotonically_increasing_id()  # the task's number above 33 bits of the row's
    order = F.col("source").asc_nulls_last()
    placed = work.write(sources.repartitionByRange(order).sortWithinPartitions(order).withColumn("row", row), "placed")
    task, in_task = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for part, rows in sorted(map(tuple, placed.groupBy(task).count().collect())):
        offsets.append((part, before))
        before += rows
    starts = sources.sparkSession.createDataFrame(offsets, "task long, before long")
    position = (F.col("before") + in_task) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (position + 1).cast("int"))
    return placed.join(starts, F.col("task") == task).select("source", "source_size", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, work: Workspace, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """One row per source: source, source_size, target, rate and seed.

    ``sizes`` has doc_id, source and size. The targets add up to the size of all documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = work.write(_weighed(sources, weights, work), "sources")
    most = most_repeats * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level != before:  # the amount for a weight of 1 rises as more sources reach their limit
        before = level
        full = most <= level * F.col("weight")
        taken, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, most)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        level = max(level, (total - taken) / open_weight) if open_weight else level
    target = F.least(most.cast("double"), level * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(most_repeats))))
    rates = sources.select("source", "source_size", target.alias("target"), F.coalesce(rate, F.lit(1.0)).alias("rate"))
    rates = work.write(rates, "rates")
    drawn = _with_plan(sizes.select("doc_id", "source", "size"), rates)
    totals = drawn.groupBy("source").agg(
        *[F.sum(_copies(F.col("plan.rate"), F.lit(seed)) * F.col("size")).alias(f"seed_{seed}") for seed in range(SEEDS)],
        F.first("plan").alias("plan"),
    )
    misses = [F.struct(F.abs(F.col(f"seed_{s}") - F.col("plan.target")), F.lit(s).alias("seed")) for s in range(SEEDS)]
    return work.write(totals.select("plan.*", F.least(*misses)["seed"].alias("seed")), "plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the row of the plan for each row's source, as the struct ``plan``."""
    plan = plan.select(F.struct("*").alias("plan"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan.source")))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, one row per input row.

    ``docs`` needs doc_id, source and text; other columns are ignored. Returns doc_id, size
    (words), source_size, target (of the document's source) and taken (words, repeats
    counted). Rows that repeat a doc_id are drawn alike. NULL is a source of its own, a NULL
    or blank text has size 0, and an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sizes = work.write(document_sizes(docs), "sizes")
    mixed = _with_plan(sizes, plan_mix(sizes, work))
    return mixed.select(
        "doc_id", "size", "plan.source_size", "plan.target",
        (_copies(F.col("plan.rate"), F.col("plan.seed")) * F.col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: all columns of ``docs``, each row as often as the mix takes it."""
    work = Workspace(docs.sparkSession, "mixing")
    plan = plan_mix(work.write(document_sizes(docs), "sizes"), work)
    rows = _with_plan(docs.select("doc_id", "source", F.struct("*").alias("row")), plan)
    copies = _copies(F.col("plan.rate"), F.col("plan.seed")).cast("int")
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
