"""A bundle of the landed tables, read lazily with their declared schemas.

``Tables(spark, path)`` reads ``<path>/<name>.parquet`` on first use;
``Tables.of(spark, issues=df, ...)`` wraps DataFrames built elsewhere (tests,
upstream jobs). Query functions accept either a bundle or a session plus a
folder through :func:`as_tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgewatch.session import ensure_utc
from forgewatch.sources.schemas import SCHEMAS


class Tables:
    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: dict[str, DataFrame] | None = None, jdbc: dict | None = None, scope=None,
                 current=()):
        self.spark = spark
        self._current = frozenset(current)
        self.path = path.rstrip("/") if path else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._jdbc = jdbc
        self._scope = scope
        self._scoped: dict[str, DataFrame] = {}
        ensure_utc(spark)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict, repo_id_bounds: tuple[int, int],
                  partitions: int = 64, schema: str | None = None) -> "Tables":
        """Read the tables from a relational database instead of Parquet.

        Tables with a ``repo_id`` column are read in ``partitions`` parallel
        range queries over ``repo_id`` (between ``repo_id_bounds``), so no single
        connection carries a whole table. Columns are cast to the declared types.
        """
        return cls(spark, None, None, jdbc={"url": url, "properties": dict(properties), "bounds": repo_id_bounds,
                                            "partitions": partitions, "schema": schema})

    def _read_jdbc(self, name: str) -> DataFrame:
        j = self._jdbc
        table = f"{j['schema']}.{name}" if j["schema"] else name
        declared = StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else None
        has_repo = declared is not None and "repo_id" in declared.fieldNames()
        if has_repo:
            lo, hi = j["bounds"]
            df = self.spark.read.jdbc(j["url"], table, column="repo_id", lowerBound=lo, upperBound=hi,
                                      numPartitions=j["partitions"], properties=j["properties"])
        else:
            df = self.spark.read.jdbc(j["url"], table, properties=j["properties"])
        if declared is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])

    def read(self, name: str) -> DataFrame:
        """Read one landed table with its declared schema (restricted to the scope, if any)."""
        df = self._read_unscoped(name)
        if self._scope is None or "repo_id" not in df.columns:
            return df
        if name not in self._scoped:
            if isinstance(self._scope, DataFrame):
                self._scoped[name] = df.join(self._scope, "repo_id", "left_semi")
            else:
                self._scoped[name] = df.filter(self._scope)
        return self._scoped[name]

    def _read_unscoped(self, name: str) -> DataFrame:
        if name not in self._frames and self._jdbc is not None:
            self._frames[name] = self._read_jdbc(name)
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} was not supplied")
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(f"{self.path}/{name}.parquet")
        return self._frames[name]

    def check_schema(self, name: str) -> None:
        """Fail if the landed file's columns or types differ from the declared schema."""
        if self.path is None or name not in SCHEMAS:
            return
        found = self.spark.read.parquet(f"{self.path}/{name}.parquet").schema
        declared = self.read(name).schema
        have = {f.name: f.dataType.simpleString() for f in found.fields}
        want = {f.name: f.dataType.simpleString() for f in declared.fields}
        if have != want:
            missing = sorted(set(want) - set(have))
            extra = sorted(set(have) - set(want))
            changed = sorted(k for k in set(want) & set(have) if want[k] != have[k])
            raise ValueError(f"schema of {name} differs from its declaration: missing {missing}, "
                             f"unexpected {extra}, changed types {changed}")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def scoped(self, repo_group_id=None, repo_id=None, repos: DataFrame | None = None) -> "Tables":
        """The same tables restricted to one repo, one repo group or a set of repos.

        ``repo_id`` wins over ``repo_group_id``; ``repos`` is any DataFrame with a
        ``repo_id`` column (for example a user's repo set). A single repo becomes an
        equality filter that reaches the Parquet scan; a group or set becomes a
        semi-join with the selected repo ids. Tables are restricted as they are read.
        """
        if repo_id is not None:
            scope = F.col("repo_id") == F.lit(int(repo_id))
        elif repos is not None:
            scope = repos.select("repo_id").distinct()
        elif repo_group_id is not None:
            scope = self.read("repos").filter(F.col("repo_group_id") == F.lit(int(repo_group_id))).select("repo_id")
        else:
            return self
        return Tables(self.spark, self.path, dict(self._frames), self._jdbc, scope=scope, current=self._current)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.path, merged, self._jdbc, self._scope, self._current)

    def is_current(self, name: str) -> bool:
        """True when ``name`` already holds one current row per key (copies and old versions removed)."""
        return name in self._current

    def mark_current(self, *names: str) -> "Tables":
        """The same bundle, declaring ``names`` as already reduced to current rows."""
        return Tables(self.spark, self.path, dict(self._frames), self._jdbc, self._scope, self._current | set(names))


def as_tables(source, path: str | None = None) -> Tables:
    """Accept a ``Tables`` bundle, or a session and the folder of the tables."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, SparkSession):
        if path is None:
            raise ValueError("a folder of tables is needed with a SparkSession")
        return Tables(source, path)
    raise TypeError(f"expected Tables or SparkSession, got {type(source).__name__}")
