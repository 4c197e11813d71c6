"""Structured Streaming jobs over landed files.

``stream_upsert_issues`` reads landed issue rows as a file stream and merges
each micro-batch into the current issues table with
:func:`forgewatch.plans.versioned.apply_batch`: every batch writes a new
version of the buckets it touches and logs its id, so a restart from the checkpoint resumes where it
stopped and a replayed batch changes nothing.

``stream_activity_counts`` keeps events per repo, action and UTC day current
as events land. Repeats are dropped within a two-day watermark; rows that land
later than the watermark (and repeats that late) are folded in by
:func:`refresh_activity_counts`, a batch recount of those days older than the
watermark for which rows have landed, so the final table equals the batch count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgewatch.functions.current import latest_per_key, lower_trim
from forgewatch.operators.landing import merge_issues
from forgewatch.plans.versioned import apply_batch, read_current
from forgewatch.session import cut_lineage, ensure_utc, scratch_dir
from forgewatch.sources.schemas import SCHEMAS
from forgewatch.sources.tables import Tables

STREAM_ISSUE_COLUMNS = ["issue_id", "repo_id", "gh_issue_number", "pull_request", "cntrb_id", "issue_title",
                        "issue_state", "created_at", "updated_at", "closed_at", "data_collection_date"]


def _session(source) -> SparkSession:
    spark = source.spark if isinstance(source, Tables) else source
    ensure_utc(spark)
    return spark


def run_issue_upsert_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, name: str = "issues",
                            file_glob: str = "*.parquet") -> None:
    """Merge every landed issue file of the folder ``landing`` into ``target`` until it is drained."""
    reader = spark.readStream.schema(SCHEMAS["issues"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_batch(spark, target, batch, f"{name}-{epoch_id}", merge_issues, ["issue_id"])

    q = (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_upsert_issues(source, path=None, target: str | None = None, checkpoint: str | None = None,
                         landing: str | None = None) -> DataFrame:
    """Current issues kept by a restartable stream over the landed issue rows."""
    spark = _session(source)
    landing = landing or f"{path}/[i]ssues.parquet"  # as a pattern, it may be a file or a folder of part files
    target = target or scratch_dir(spark, "issues-current")
    checkpoint = checkpoint or scratch_dir(spark, "issues-stream-checkpoint")
    run_issue_upsert_stream(spark, landing, target, checkpoint)
    current = read_current(spark, target)
    return current.select(*STREAM_ISSUE_COLUMNS)


def _event_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy("repo_id", lower_trim("action").alias("action"),
                           F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("events")))


def run_activity_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        watermark: str = "2 days", file_glob: str = "*.parquet") -> None:
    """Stream events of the folder ``landing`` into per (repo, action, day) counts (a versioned table)."""
    ev = spark.readStream.schema(SCHEMAS["issue_events"]).option("pathGlobFilter", file_glob).parquet(landing)
    counts = (ev.withWatermark("created_at", watermark)
              .dropDuplicatesWithinWatermark(["event_id"])
              .groupBy("repo_id", lower_trim("action").alias("action"), F.window("created_at", "1 day"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select("repo_id", "action", F.to_date("window.start").alias("day"), "events"))

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        _replace_counts(spark, target, batch, f"activity-{epoch_id}", int(epoch_id))

    q = (counts.writeStream.outputMode("update").foreachBatch(merge_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _replace_counts(spark: SparkSession, target: str, counts: DataFrame, batch_id: str, epoch: int,
                    recount: int = 0) -> None:
    """Put ``counts`` in the place of stored ones; at the same epoch, the latest recount outdoes the stream."""
    stamped = counts.withColumn("epoch", F.lit(epoch).cast("long")).withColumn("recount", F.lit(recount).cast("long"))
    apply_batch(spark, target, stamped, batch_id, lambda rows: latest_per_key(
        rows, ["repo_id", "action", "day"], ["epoch", "recount"]), ["day"])


def refresh_activity_counts(spark: SparkSession, landed_events: DataFrame, target: str,
                            watermark_days: int = 2) -> DataFrame:
    """Recount, in batch, the days up to the watermark's own for which rows have landed since the last refresh.

    The stream may have dropped rows older than the watermark, which can fall on
    the watermark's own day, so only later days are taken from the stream as they are.
    ``<target>/landed_rows`` keeps how many rows each day had when it was recounted; only
    days with another number are counted anew, so a refresh costs one narrow scan and
    the events of the days that changed.
    """
    newest = landed_events.agg(F.max("created_at")).first()[0]
    current = read_current(spark, target)
    if newest is not None:
        horizon = F.date_sub(F.lit(newest).cast("timestamp").cast("date"), int(watermark_days) - 1)
        day = F.to_date("created_at")
        changed = landed_events.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("landed")).filter(
            F.col("day") < horizon)
        known = read_current(spark, f"{target}/landed_rows")
        if known is not None:
            changed = changed.join(known, ["day", "landed"], "left_anti")
        changed = cut_lineage(changed)
        if not changed.isEmpty():
            run = uuid.uuid4().hex
            late = landed_events.withColumn("day", day).join(changed, "day", "left_semi")
            last = current.agg(F.max("epoch").alias("epoch"), F.max("recount").alias("recount")).first()
            _replace_counts(spark, target, _event_counts(late.dropDuplicates(["event_id"])), f"refresh-{run}",
                            last.epoch or 0, (last.recount or 0) + 1)
            apply_batch(spark, f"{target}/landed_rows", changed, run,
                        lambda rows: rows.groupBy("day").agg(F.max("landed").alias("landed")), ["day"])
            current = read_current(spark, target)
    return current.select("repo_id", "action", "day", "events")


def stream_activity_counts(source, path=None, target: str | None = None, checkpoint: str | None = None,
                           landing: str | None = None) -> DataFrame:
    """Events per repo, action and day, kept by a stream and completed by the batch refresh."""
    spark = _session(source)
    landing = landing or f"{path}/[i]ssue_events.parquet"
    target = target or scratch_dir(spark, "activity-counts")
    checkpoint = checkpoint or scratch_dir(spark, "activity-stream-checkpoint")
    run_activity_stream(spark, landing, target, checkpoint)
    landed = spark.read.schema(SCHEMAS["issue_events"]).option("pathGlobFilter", "*.parquet").parquet(landing)
    return refresh_activity_counts(spark, landed, target)


STREAM_ACTIVITY_COUNTS_SQL = """
SELECT repo_id, lower(trim(action)) AS action, CAST(created_at AS DATE) AS day, count(*) AS events
FROM (SELECT DISTINCT ON (event_id) * FROM issue_events) GROUP BY ALL
"""


STREAM_UPSERT_ISSUES_SQL = """
SELECT issue_id, arg_max(repo_id, data_collection_date) AS repo_id,
  arg_max(gh_issue_number, data_collection_date) AS gh_issue_number,
  arg_max(pull_request, data_collection_date) AS pull_request, arg_max(cntrb_id, data_collection_date) AS cntrb_id,
  replace(arg_max(issue_title, data_collection_date), chr(0), chr(65533)) AS issue_title,
  CASE WHEN arg_max(issue_state, data_collection_date) = 'opened' THEN 'open'
       ELSE arg_max(issue_state, data_collection_date) END AS issue_state,
  CAST(arg_max(created_at, data_collection_date) AS TIMESTAMP) AS created_at,
  CAST(arg_max(updated_at, data_collection_date) AS TIMESTAMP) AS updated_at,
  CAST(arg_max(closed_at, data_collection_date) AS TIMESTAMP) AS closed_at,
  CAST(max(data_collection_date) AS TIMESTAMP) AS data_collection_date
FROM issues GROUP BY issue_id
"""
