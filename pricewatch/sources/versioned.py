"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE`` and cannot be overwritten while it is read. Each change is therefore written
to a new numbered directory, which is committed once Spark writes its ``_SUCCESS`` marker. Readers see the
previous version until then, failed writes are ignored, and nothing is ever overwritten or removed.

A commit may carry a tag, such as a run date or a batch number. Writes with an already committed tag are
skipped, which makes restarts idempotent. Each table supports only one writer at a time.

``superseded_files`` returns glob patterns for data files that are no longer read, for a retention job to expire.
The patterns exclude the ``_SUCCESS`` markers, which are needed to track committed tags.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from pricewatch.operators.joins import lacking_key, lookup
from pricewatch.schemas import column_types
from pricewatch.sources.workspace import exists, list_names

_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>[a-z]+)-[0-9a-f]{8}-(?P<tag>[\w.-]*)"
)


class Commit(NamedTuple):
    number: int
    tag: str
    path: str


class CommitLog:
    """An ordered log of the commits under a table path.

    Directory names include the table ``kind``, since reading one kind as another would silently return wrong rows.
    """

    kind = "files"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[Commit]:
        matches = list(
            filter(
                None,
                map(_COMMIT_NAME_PATTERN.fullmatch, list_names(self.spark, self.path)),
            )
        )
        if matches and matches[0]["kind"] != self.kind:
            raise TypeError(
                f"{self.path} holds a {matches[0]['kind']} table, not a {self.kind} table."
            )
        attempts = [
            Commit(int(match["number"]), match["tag"], f"{self.path}/{match[0]}")
            for match in matches
        ]
        # A failed attempt's number is reused, so only duplicate numbers and the last attempt need a _SUCCESS check.
        counts = Counter(attempt.number for attempt in [*attempts, *attempts[-1:]])
        return [
            c
            for c in attempts
            if counts[c.number] == 1 or exists(self.spark, f"{c.path}/_SUCCESS")
        ]

    def tags(self) -> set[str]:
        return {commit.tag for commit in self.commits() if commit.tag}

    def write(
        self, writer: DataFrameWriter | Callable[[str], None], tag: str = ""
    ) -> Commit:
        """Write a new commit, or return the existing one if the tag is already committed.

        A callable writer receives the output directory and must write the ``_SUCCESS`` marker as its last step.
        """
        commits = self.commits()
        for commit in commits:
            if tag and commit.tag == tag:
                return commit
        commit_number = _next_commit_number(commits)
        dir_name = f"{commit_number:08d}-{self.kind}-{uuid4().hex[:8]}-{tag}"
        if not _COMMIT_NAME_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        if callable(writer):
            writer(f"{self.path}/{dir_name}")
        else:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).save(f"{self.path}/{dir_name}")
        return Commit(commit_number, tag, f"{self.path}/{dir_name}")


def _next_commit_number(commits: Sequence[Commit]) -> int:
    return commits[-1].number + 1 if commits else 0


def _split_at_full_commit(
    commits: list[Commit], full_every: int
) -> tuple[list[Commit], list[Commit]]:
    """Split commits into those before the latest full commit and those from it onward."""
    start = max(
        (i for i, commit in enumerate(commits) if commit.number % full_every == 0),
        default=0,
    )
    return commits[:start], commits[start:]


class _ParquetTable(CommitLog):
    """Base Parquet table. With a declared schema, columns are resolved by name and an empty table is readable."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        super().__init__(spark, path)
        self._columns = list(column_types(schema)) if schema else ["*"]
        self._stored_schema: str | StructType | None = schema

    def _write_rows(self, df: DataFrame, tag: str) -> DataFrame:
        self._stored_schema = self._stored_schema or df.schema
        return self._read([self.write(df.write.format("parquet"), tag).path])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if self._stored_schema is None:
            if not paths:
                raise FileNotFoundError(f"Nothing is committed in {self.path}")
            return self.spark.read.parquet(*paths)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)


class AppendOnlyTable(_ParquetTable):
    """A table in which each commit appends rows."""

    kind = "log"

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append the rows and return them as stored."""
        return self._write_rows(df.select(self._columns), tag)

    def read(self, tags: Collection[str] | None = None) -> DataFrame:
        return self._read(
            [
                commit.path
                for commit in self.commits()
                if tags is None or commit.tag in tags
            ]
        )


class SnapshotTable(_ParquetTable):
    """A table in which each commit is a full snapshot that replaces the previous one."""

    kind = "snapshot"

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents and return the rows as stored."""
        return self._write_rows(df.select(self._columns), tag)

    def read(self) -> DataFrame:
        return self._read([commit.path for commit in self.commits()[-1:]])

    def superseded_files(self) -> list[str]:
        return [f"{commit.path}/part-*" for commit in self.commits()[:-1]]


def publish_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot table at ``path`` and return its new rows."""
    return SnapshotTable(df.sparkSession, path).replace(df)


class LedgerTable(_ParquetTable):
    """A table of open rows and settled (finalized) rows, such as closed versions and deleted prices.

    A commit stores only newly opened rows and the final state of newly settled rows. All open rows for a ``key``
    are always settled together. Every ``full_every``-th commit checkpoints the open rows without changing them,
    which bounds the number of commits merged to read them, regardless of the size of the settled history.
    """

    kind = "ledger"
    full_every = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        is_open: Column,
    ):
        super().__init__(spark, path, schema)
        self._key, self._is_open = list(key), is_open
        self._stored_schema = f"{schema}, _commit int"

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows; do nothing if the table already has a commit."""
        if not self.commits():
            self._commit(df)

    def apply(self, changes_df: DataFrame, tag: str = "") -> None:
        """Commit settled and newly opened rows atomically."""
        if _next_commit_number(self.commits()) % self.full_every == 0:
            self._commit(self.open_rows())
        self._commit(changes_df, tag)

    def open_rows(self) -> DataFrame:
        _, recent_commits = _split_at_full_commit(self.commits(), self.full_every)
        df = self._read(self._parts(recent_commits, "open"))
        settled_paths = self._parts(recent_commits[1:], "settled")
        if settled_paths:
            last_settled_df = (
                self._read(settled_paths)
                .groupBy(self._key)
                .agg(F.max("_commit").alias("_settled"))
            )
            df = lookup(df, last_settled_df, self._key).filter(
                "_settled IS NULL OR _settled <= _commit"
            )
        return df.select(self._columns)

    def read(self) -> DataFrame:
        return (
            self._read(self._parts(self.commits(), "settled"))
            .select(self._columns)
            .union(self.open_rows())
        )

    def changes(self) -> DataFrame:
        """Return all change records as committed, excluding the seed and checkpoints."""
        commits = [
            commit for commit in self.commits() if commit.number % self.full_every
        ]
        return self._read(
            self._parts(commits, "settled") + self._parts(commits, "open")
        ).select(self._columns)

    def superseded_files(self) -> list[str]:
        older_commits, _ = _split_at_full_commit(self.commits(), self.full_every)
        return [f"{path}/part-*" for path in self._parts(older_commits, "open")]

    def _commit(self, df: DataFrame, tag: str = "") -> None:
        commit_col = lit(_next_commit_number(self.commits())).alias("_commit")
        part_col = when(self._is_open, "open").otherwise("settled").alias("part")
        self.write(
            df.select(*self._columns, commit_col, part_col)
            .write.format("parquet")
            .partitionBy("part"),
            tag,
        )

    def _parts(self, commits: Sequence[Commit], partition: str) -> list[str]:
        paths = (f"{commit.path}/part={partition}" for commit in commits)
        return [path for path in paths if exists(self.spark, path)]


class KeyedTable(_ParquetTable):
    """A merge-on-read table in which an upsert replaces all rows for the incoming keys and preserves the rest.

    A commit stores only its changes, and a read resolves each key to its latest commit. Every
    ``full_every``-th commit stores a full snapshot, which bounds the number of commits a read merges.
    """

    kind = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        full_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._key, self.full_every = list(key), full_every
        self._stored_schema = schema and f"{schema}, _deleted boolean, _commit int"

    def upsert(
        self, df: DataFrame, tag: str = "", delete: DataFrame | None = None
    ) -> None:
        """Insert or replace the rows for each key in ``df``, and remove existing rows for the keys in ``delete``."""
        changes_df = df.select(self._columns).withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones_df = (
                delete.select(self._key).distinct().withColumn("_deleted", lit(True))
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        commit_number = _next_commit_number(self.commits())
        if commit_number and commit_number % self.full_every == 0:
            unchanged_df = lacking_key(self.read(), changes_df, self._key).withColumn(
                "_deleted", lit(False)
            )
            changes_df = changes_df.filter(~col("_deleted")).unionByName(unchanged_df)
        self._write_rows(changes_df.withColumn("_commit", lit(commit_number)), tag)

    def delete(self, keys_df: DataFrame) -> None:
        self.upsert(self.read().filter(lit(False)), delete=keys_df)

    def read(self) -> DataFrame:
        paths = [
            commit.path
            for commit in _split_at_full_commit(self.commits(), self.full_every)[1]
        ]
        df = self._read(paths[:1])
        if len(paths) > 1:
            # Aggregate only the changes; as long as they are small, the full snapshot is not shuffled.
            changes_df = self._read(paths[1:])
            latest_commits_df = changes_df.groupBy(self._key).agg(
                F.max("_commit").alias("_commit")
            )
            latest_changes_df = lookup(
                changes_df, latest_commits_df, [*self._key, "_commit"], "left_semi"
            )
            df = lacking_key(df, changes_df, self._key).unionByName(latest_changes_df)
        return df.filter(~col("_deleted")).drop("_deleted", "_commit")

    def superseded_files(self) -> list[str]:
        return [
            f"{commit.path}/part-*"
            for commit in _split_at_full_commit(self.commits(), self.full_every)[0]
        ]
