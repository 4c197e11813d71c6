"""Spark session settings the library relies on, and the shared scratch folder.

All time bucketing assumes a UTC session (``spark.sql.session.timeZone``), so
``date_trunc`` boundaries are UTC midnights. Jobs that cut lineage or stage
intermediate tables write under the cluster's ``spark.checkpoint.dir``, a
folder every executor can reach; a machine-local temporary folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app: str = "forgewatch",
                conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Buckets and day boundaries are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, on storage every executor can reach.

    The base is the session's checkpoint folder (``spark.checkpoint.dir``). Where none is
    set, a session on one machine uses its temporary folder, and a cluster's gets an error,
    since its executors would not see each other's files.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        base = tempfile.gettempdir()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder when one is configured.

    Jobs that reuse an expensive intermediate many times (model refits) cut its
    lineage so a lost executor does not trigger recomputation from the sources.
    Without a configured folder the frame is cached instead (memory and disk).
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()
