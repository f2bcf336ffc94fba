"""A Parquet table with one row per key that supports atomic upserts and deletes."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ridgebeam.sources.folders import list_visible_names, hadoop_path
from ridgebeam.sources.schemas import InputError

_CHANGE_FIELDS = [
    StructField("_present", BooleanType()),
    StructField("_version", LongType()),
]


class _Commit(NamedTuple):
    version: int
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.kind}-{self.attempt}"


class KeyedTable:
    """A merge-on-read table stored as a full snapshot plus subsequent changes.

    Every write goes to a new folder under ``data`` and is committed by creating an empty marker file
    of the same name in ``commits``. An interrupted write therefore leaves either the old or the new
    version, even on object stores. A merge writes only the changed keys; after ``compact_after`` merges
    the table is compacted into a new snapshot. Concurrent writers are not supported.

    A long-running writer deletes its own commits once two newer snapshots exist, which gives
    readers a full snapshot interval to finish. Commits from earlier runs are never deleted.

    With a ``schema``, a table that was never written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: StructType | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self.compact_after = compact_after
        self._written: list[_Commit] = []

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later commits do not change the returned DataFrame."""
        live_commits = self._live_commits()
        if not live_commits:
            if self.schema is None:
                raise InputError(f"No table has been stored at {self.path}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        snapshot = reader.parquet(self._folder(live_commits[0], "rows"))
        if len(live_commits) == 1:
            return snapshot

        changes = self.spark.read.schema(
            StructType([*snapshot.schema, *_CHANGE_FIELDS])
        ).parquet(*(self._folder(commit, "rows") for commit in live_commits[1:]))
        changed_keys = changes.select(col(self.key).alias("_changed"))
        unchanged_rows = snapshot.join(
            changed_keys, col(self.key).eqNullSafe(col("_changed")), "left_anti"
        )
        if len(live_commits) > 2:
            changes = (
                changes.groupBy(self.key)
                .agg(max_by(struct("*"), "_version").alias("_row"))
                .select("_row.*")
            )
        return unchanged_rows.unionByName(
            changes.where("_present").drop("_present", "_version")
        )

    def read_ledger(self) -> DataFrame:
        """Read the ledger stored with the latest commit."""
        return self.spark.read.parquet(self._folder(self._commits()[-1], "ledger"))

    def replace(self, rows: DataFrame, ledger: DataFrame | None = None) -> None:
        """Overwrite the table with ``rows``. An optional ``ledger`` of its inputs is stored in the same commit."""
        superseded_commits = self._live_commits()
        self._commit(self._next_commit("full"), rows, ledger)
        while (
            superseded_commits
            and self._written[0].version < superseded_commits[0].version
        ):
            self._discard(self._written.pop(0))

    def merge(
        self,
        rows: DataFrame,
        scope: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return the keys that were written.

        ``scope`` lists the distinct, non-null keys that were recomputed, and must include every key in
        ``rows``. Keys in ``scope`` with no matching row are deleted.
        """
        live_commit_count = len(self._live_commits())
        commit = self._next_commit("changes" if live_commit_count else "full")
        if live_commit_count:
            rows = rows.withColumn("_present", lit(True))
            if scope is not None:
                rows = scope.select(self.key).join(rows, self.key, "left")
            rows = rows.withColumn("_version", lit(commit.version).cast("bigint"))
        self._commit(commit, rows, ledger)
        if live_commit_count >= self.compact_after:
            self.replace(self.read(), None if ledger is None else self.read_ledger())
        return self.spark.read.schema(rows.select(self.key).schema).parquet(
            self._folder(commit, "rows")
        )

    def _commit(
        self, commit: _Commit, rows: DataFrame, ledger: DataFrame | None
    ) -> None:
        rows.write.parquet(self._folder(commit, "rows"))
        if ledger is not None:
            ledger.write.parquet(self._folder(commit, "ledger"))
        file_system, marker = hadoop_path(
            self.spark, f"{self.path}/commits/{commit.name}"
        )
        file_system.create(marker, False).close()
        self._written.append(commit)

    def _discard(self, commit: _Commit) -> None:
        for subfolder in ("commits", "data"):
            file_system, location = hadoop_path(
                self.spark, f"{self.path}/{subfolder}/{commit.name}"
            )
            file_system.delete(location, True)

    def _commits(self) -> list[_Commit]:
        name_parts = (
            name.split("-")
            for name in list_visible_names(self.spark, f"{self.path}/commits")
        )
        return [
            _Commit(int(version), kind, attempt)
            for version, kind, attempt in name_parts
        ]

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot commit and the change commits after it."""
        commits = self._commits()
        snapshot_version = max(
            (commit.version for commit in commits if commit.kind == "full"), default=0
        )
        return [commit for commit in commits if commit.version >= snapshot_version]

    def _next_commit(self, kind: str) -> _Commit:
        latest_version = max((commit.version for commit in self._commits()), default=-1)
        return _Commit(latest_version + 1, kind, uuid4().hex)

    def _folder(self, commit: _Commit, subfolder: str) -> str:
        return f"{self.path}/data/{commit.name}/{subfolder}"
