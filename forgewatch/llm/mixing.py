"""Mix sources to target weights that change over the course of training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgewatch.llm.staging import running_totals, staged

#: No source is repeated more often than this.
MAX_PASSES = 3
#: Weight of each source at the start, the middle and the end of training, dealt to the
#: sources in order and then from the front again. Their means stand as 5 : 2 : 1.
CURRICULUM = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))


def _area(knots: Sequence[float]) -> list[float]:
    """Demand up to each knot: the integral of the straight lines between the weights."""
    out = [0.0]
    for a, b in zip(knots, knots[1:]):
        out.append(out[-1] + (a + b) / 2 / (len(knots) - 1))
    return out


def source_targets(sizes: DataFrame, weight: Column, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: the tokens that the mix takes from each source.

    ``sizes`` holds a row per source with its ``source_size``. The sources share the sum
    of all sizes by weight; a target stops at ``max_passes`` times the source's size and
    the excess goes to the others by weight. So all stand at one level of tokens per
    weight, or at their cap. Taking the sources in the order in which they fill up, the
    tokens left for the rest, per weight, rise until no source fills up any more and fall
    after that: their maximum is the level.
    """
    filling = Window.partitionBy().orderBy(F.col("_cap") / F.col("_weight"), "_place")
    filled = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(filled), F.lit(0))) \
        / F.sum("_weight").over(rest)
    return (sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * max_passes)
            .withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("_weight")))
            .drop("_weight", "_cap", "_level"))


def mix_sources(docs: DataFrame, curriculum: Sequence[Sequence[float]] = CURRICULUM,
                max_passes: int = MAX_PASSES) -> DataFrame:
    """Order documents for training so that each source follows its weight schedule.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (tokens, not null); other columns are
    left out. Returns a row per document and use: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``uses``, ``copy`` (0 for the first use) and ``position``
    (0 to 1), range-sorted by position. Documents the mix leaves out come once, with 0
    uses and null copy and position, in front.

    Sources rank by code point, null last, and take the schedules of ``curriculum`` in
    turn. A source's documents are laid end to end in hash order, over and over until its
    target is met; the tokens before a document say when the integrated schedule asks for
    it. Sources without tokens have target 0. Repeated rows count as documents of their
    own. Reruns agree, since only ids and sizes decide.
    """
    areas = [_area(knots) for knots in curriculum]
    by_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    schedule = F.pmod(F.col("_place"), F.lit(len(curriculum)))
    weight = F.element_at(F.array(*[F.lit(a[-1]) for a in areas]), schedule + 1)
    sources = staged(source_targets(by_source.withColumn("_place", place), weight, max_passes), "sources")

    keyed = docs.select("doc_id", F.col("source").alias("_source"), "size").join(
        sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source").withColumn("_hash", F.xxhash64("doc_id"))
    laid = running_totals(keyed, ["_hash", "doc_id", "size"], "size", by=["_place"])

    middle = F.col("total_before") + F.col("size") / 2
    uses = F.when(F.col("source_size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)
    uses = F.greatest(F.lit(0), F.least(F.lit(max_passes), uses)).cast("int")
    copies = F.when(F.col("uses") > 0, F.sequence(F.lit(0), F.col("uses") - 1))
    asked = (F.col("copy") * F.col("source_size") + middle) / F.col("target")
    return (laid.withColumn("uses", uses).withColumn("copy", F.explode_outer(copies))
            .withColumn("position", _when_asked(asked, schedule, curriculum, areas))
            .select("doc_id", "source", "size", "source_size", "target", "uses", "copy", "position")
            .repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id", "copy"))


def _when_asked(share: Column, schedule: Column, curriculum, areas) -> Column:
    """The time at which ``share`` of a schedule's whole demand has been asked for.

    Within a segment the weight runs from a to b over a time h, so the demand after t is
    a t + (b - a) t^2 / 2h; the root is written so that it also holds for a = b.
    """
    out = F.lit(None).cast("double")
    for i, (knots, area) in enumerate(zip(curriculum, areas)):
        h = 1 / (len(knots) - 1)
        for k in reversed(range(len(knots) - 1)):
            a, slope = knots[k], (knots[k + 1] - knots[k]) / h
            left = share * area[-1] - area[k]
            t = k * h + 2 * left / (a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * slope * left)))
            out = F.when((schedule == i) & (left >= 0 if k else F.lit(True)) & out.isNull(), t).otherwise(out)
    return out


def word_count(text: Column) -> Column:
    """Words of ``text``: runs of anything but space, tab, newline, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: words, repeats counted, with its source's size and target."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.filter(F.coalesce("copy", F.lit(0)) == 0).select(
        "doc_id", "size", "source_size", "target", (F.col("uses") * F.col("size")).alias("taken"))
