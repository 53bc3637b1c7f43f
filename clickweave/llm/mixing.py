"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents queue in shuffled
order, and each has a virtual finish time: the words of its source up to and
with it, divided by the source's target. All sources then run side by side:
sorted by finish time and cut at the budget, the queue gives each source about
its target. A source that is smaller than its target starts again from the front.

Running sums are taken inside hash slices of a source and joined with the sums
of the slices before, so a source that holds much of the corpus is spread over
many tasks. Everything here is built-in expressions.

``docs`` has ``doc_id, text, source``; other columns are carried along and may
have any name that does not start with two underscores. A null text has no
words, and a null source is a source of its own. Repeated rows queue one by
one; ties never matter, since rows that tie are equal. An empty table gives an
empty result, and a source without words gets no target and no place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.context import stored

#: The weights that sources take in turn, in the order of their names.
WEIGHTS = (1, 2, 3)
#: How often the mixture takes a document at most.
MAX_COPIES = 3
#: Hash slices of a source, and slots of virtual time between 0 and 1.
SLICE_BITS = 12
SLOTS = 1 << 12


def word_count(text: str) -> Column:
    """Words between blanks, without building a list of them."""
    shrunk = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(shrunk, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with each row's size, its place in the shuffled order, and its slice of its source."""
    rows = docs.withColumns({
        "__size": word_count("text"), "__order": F.xxhash64(F.lit(seed), "doc_id", "text"),
        # never null, and in the order of the names with null last
        "__source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(">")),
    })
    return rows.withColumn("__slice", F.shiftrightunsigned("__order", 64 - SLICE_BITS))


def source_targets(sizes: DataFrame, budget: Column, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``__source, __source_size, __target``: the budget shared by weight, no source above ``MAX_COPIES`` times its size.

    What a full source can't take goes to the others by weight. With the
    sources sorted by how soon they fill up, those that do are the first ones,
    so one pass over one row per source finds the level at which all is shared.
    """
    every = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("__rank", F.row_number().over(every.orderBy("__source")) - 1)
    ranked = ranked.withColumn("__weight", F.array(*map(F.lit, map(float, weights)))[F.col("__rank") % len(weights)])
    ranked = ranked.withColumn("__most", F.col("__source_size") * MAX_COPIES)
    full_at = F.col("__most") / F.col("__weight")
    earlier = every.orderBy(full_at, "__source").rowsBetween(Window.unboundedPreceding, -1)
    rest = budget - F.coalesce(F.sum("__most").over(earlier), F.lit(0))
    level = rest / (F.sum("__weight").over(every) - F.coalesce(F.sum("__weight").over(earlier), F.lit(0.0)))
    levels = ranked.withColumn("__level", F.when(level <= full_at, level))
    shared = F.col("__weight") * F.max("__level").over(every)
    return levels.select("__source", "__source_size", F.least(F.col("__most").cast("double"), shared).alias("__target"))


def slice_starts(rows: DataFrame, budget: int | None, weights: Sequence[float]) -> DataFrame:
    """For each slice of a source, the words of the slices before it, and the size and target of the source."""
    slices = stored(rows.groupBy("__source", "__slice").agg(F.sum("__size").alias("__words")), "mix-slices")
    sizes = slices.groupBy("__source").agg(F.sum("__words").alias("__source_size"))
    total = F.sum("__source_size").over(Window.partitionBy(F.lit(0))) if budget is None else F.lit(budget)
    earlier = Window.partitionBy("__source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    return slices.select("__source", "__slice", F.coalesce(F.sum("__words").over(earlier), F.lit(0)).alias("__before")).join(
        source_targets(sizes, total, weights), "__source")


def queued(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows with ``__reach``, the words of their source up to and with them."""
    own = Window.partitionBy("__source", "__slice").orderBy("__order", "doc_id", "__size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("__within", F.sum("__size").over(own)).join(starts, ["__source", "__slice"]).withColumn(
        "__reach", F.col("__before") + F.col("__within"))


def finish_times() -> Column:
    """The virtual finish time of each possible copy of a document; none in a source without a target."""
    times = [(F.col("__source_size") * k + F.col("__reach")) / F.col("__target") for k in range(MAX_COPIES)]
    return F.when(F.col("__target") > 0, F.array(*times)).otherwise(F.array().cast("array<double>"))


def last_finish(queue: DataFrame, budget: int | None) -> tuple[float, float]:
    """Where the sorted queue reaches the budget: copies that finish before the first time or by the second are taken.

    Slots of virtual time are summed first; only the one in which the budget runs out is sorted.
    """
    copies = queue.select("__size", F.explode(finish_times()).alias("__finish")).withColumn(
        "__slot", F.least(F.floor(F.col("__finish") * SLOTS), F.lit(64 * SLOTS)))
    total = budget if budget is not None else queue.agg(F.sum("__size")).first()[0] or 0
    up_to = Window.partitionBy(F.lit(0)).orderBy("__slot")
    slots = copies.groupBy("__slot").agg(F.sum("__size").alias("__words")).withColumn("__sum", F.sum("__words").over(up_to))
    cut = slots.where(F.col("__sum") > total).orderBy("__slot").select("__slot", (F.col("__sum") - F.col("__words")).alias("before")).first()
    if cut is None:
        return float("inf"), float("inf")
    times = copies.where(F.col("__slot") == cut["__slot"]).groupBy("__finish").agg(F.sum("__size").alias("__words"))
    reached = times.withColumn("__sum", cut["before"] + F.sum("__words").over(Window.partitionBy(F.lit(0)).orderBy("__finish")))
    last = reached.where(F.col("__sum") <= total).agg(F.max("__finish")).first()[0]
    return cut["__slot"] / SLOTS, -1.0 if last is None else last


def taken_times(before: float, last: float) -> Column:
    return F.filter(finish_times(), lambda t: (t < before) | (t <= last))


def mixing_plan(docs: DataFrame, budget: int | None = None, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mixture takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``size`` counts words, ``target`` is that of the document's source, and
    ``budget`` is in words too (default: all words of ``docs``).
    """
    rows = stored(measured(docs.select("doc_id", "source", "text"), seed).drop("text"), "mix-sizes")
    queue = stored(queued(rows, slice_starts(rows, budget, weights)), "mix-queue")
    copies = F.size(taken_times(*last_finish(queue, budget)))
    return queue.select("doc_id", "source", F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
                        F.col("__target").alias("target"), copies.alias("copies"))


def mix_sources(docs: DataFrame, budget: int | None = None, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as ``mixing_plan`` says, sorted by virtual finish time."""
    rows = measured(docs, seed)
    starts = stored(slice_starts(rows, budget, weights), "mix-starts")
    queue = queued(rows, starts)
    cut = last_finish(stored(queue.select("__size", "__source_size", "__reach", "__target"), "mix-queue"), budget)
    return queue.withColumn("__finish", F.explode(taken_times(*cut))).orderBy("__finish", "__source", "__order").select(
        *[F.col(f"`{c}`") for c in docs.columns])
