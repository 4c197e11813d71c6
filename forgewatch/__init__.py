"""forgewatch: open-source community health analytics on Spark.

Landed git, GitHub and GitLab activity (repos, contributors, commits, issues,
pull requests, events, messages, snapshots, code scans and releases) is read as
typed DataFrames; every metric, derived table and model is a function that
returns a lazy DataFrame so Catalyst can prune, push down and plan it.

Every query function takes ``(source, path=None, **params)`` where ``source``
is either a :class:`~pyspark.sql.SparkSession` (tables are then read from the
folder ``path``) or a :class:`forgewatch.sources.tables.Tables` bundle.
"""

from forgewatch.session import get_session, scratch_dir
from forgewatch.sources.tables import Tables, as_tables

__all__ = ["get_session", "scratch_dir", "Tables", "as_tables"]
