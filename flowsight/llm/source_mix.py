"""Mixing of sources to target weights by weighted random sampling.

Every source gets a budget of words.  Whole passes over a source come first; the rest of its
budget is filled by sampling without replacement, where a document's key is an exponential
draw divided by its quality weight and the smallest keys win.

Sorting a source by key would put a large source into one task.  Instead the keys are dealt
into ranges of some ten thousand documents; only the range in which the budget runs out is
sorted, and all others are taken or left whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.session import saved

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
_RANGE_ROWS = 10_000
_SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words between spaces and control characters tab to carriage return; null: 0."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.size(F.split(trimmed, "[ \\t-\\r]+"))
    return F.when(F.length(trimmed) > 0, words).otherwise(0).cast("bigint")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for texts whose words have 3 to 12 bytes on average, else a quarter."""
    mean = F.octet_length(text) / F.greatest(size, F.lit(1))
    return F.when(mean.between(4, 13), 1.0).otherwise(0.25)


def with_sampling_key(docs: DataFrame) -> DataFrame:
    """Add size (words) and key (exponential draw over quality weight) to ``docs``.

    The draw follows from doc_id and text, so reruns agree.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sized = docs.withColumn("size", word_count(F.col("text")))
    return sized.withColumn("key", -F.log(draw) / quality_weight(F.col("text"), F.col("size")))


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """One row a source: source_size, target, passes, n_ranges, cut_range and cut_key.

    ``sized`` has source, size and key.  Sources in code-point order, null last, weigh
    ``weights`` in turn and share the words of all; what exceeds ``most_passes`` times a
    source's size goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # one row a source
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", F.lit(most_passes) * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    heavier = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - full) / heavier
    sources = sources.withColumn("level", level)
    open_level = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))
    share = F.coalesce(F.max(open_level).over(Window.partitionBy()), F.lit(0.0)) * F.col("weight")
    target = F.least(share, F.col("most").cast("double"))
    passes = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    sources = saved(
        sources.select(
            "source",
            "source_size",
            target.alias("target"),
            passes.cast("bigint").alias("passes"),
            F.ceil(F.col("n") / _RANGE_ROWS).alias("n_ranges"),
        ),
        "sources",
    )
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    dealt = _join_sources(sized.select("source", "size", "key"), sources).withColumn("range", _range())
    so_far = Window.partitionBy("source").orderBy("range")
    sums = dealt.groupBy("source", "range", rest.alias("rest")).agg(F.sum("size").alias("size"))
    sums = sums.withColumn("upto", F.sum("size").over(so_far))
    cut = sums.filter("upto > rest").groupBy("source").agg(
        F.min_by(F.struct("range", "rest", (F.col("upto") - F.col("size")).alias("before")), "range").alias("cut")
    )
    cut = saved(cut.select("source", F.col("cut.range").alias("cut_range"), F.col("cut.rest"), F.col("cut.before")), "cuts")
    inside = _join_sources(dealt.drop("rest"), cut).filter("range = cut_range")
    in_range = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(in_range) - F.col("size") / 2
    last = inside.withColumn("middle", middle).filter("middle <= rest").groupBy("source").agg(F.max("key").alias("cut_key"))
    plan = _join_sources(_join_sources(sources, cut.select("source", "cut_range"), "left"), last, "left")
    return saved(plan, "mix")


def mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with source_size, target and taken: the words the mix takes of each document.

    ``taken`` is the document's size times the number of times it is read.  Rows equal in
    doc_id, text and source are read equally often.  Documents without words take nothing.
    """
    own = _join_sources(sized, plan).withColumn("_range", _range())
    extra = (F.col("_range") < F.col("cut_range")) | ((F.col("_range") == F.col("cut_range")) & (F.col("key") <= F.col("cut_key")))
    times = F.col("passes") + F.when(extra, 1).otherwise(0)
    return own.withColumn("taken", times * F.col("size")).drop("_range", "passes", "n_ranges", "cut_range", "cut_key")


def _range() -> Column:
    return F.floor(F.col("n_ranges") * (1 - F.exp(-F.col("key"))))


def _join_sources(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
