"""Parquet tables with atomic, idempotent commits.

A commit writes new directories and then replaces a small *head* file that lists the directories
visible to readers. Each commit label is applied at most once, so job restarts and micro-batch
replays create no duplicates. Data files are never modified or deleted, and no operation lists the
commit history. An upsert either appends row versions to a keyed table or overwrites partitions.
"""

import json
import os
import re
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom import storage
from meterloom.concurrency import run_concurrently

# Placeholder partition value for unpartitioned tables.
UNPARTITIONED = ""
# Compaction threshold: merge a partition's recent commits once this many are of a similar age.
CROWD = 8

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9._-]+")


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, partition column and deduplication key."""

    name: str
    schema: str
    partition_by: str | None = None
    key: tuple[str, ...] = ()

    @property
    def full_key(self) -> list[str]:
        """The key columns plus the partition column, if any."""
        return [*self.key, self.partition_by] if self.partition_by else list(self.key)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, collecting only those to the driver."""
        if self.partition_by is None:
            return [UNPARTITIONED]
        partitions_df = df.select(self.partition_by).distinct()
        return [
            value
            for (value,) in partitions_df.select(
                partitions_df[0].cast("string")
            ).collect()
        ]


@dataclass
class _Snapshot:
    """The latest commit and the live commits of each table partition.

    Each live commit ID maps to its weight: the number of commits compacted into it.
    """

    commits: int = 0
    label: str | None = None
    commit_id: str | None = None
    live: dict[str, dict[str, dict[str, int]]] = field(default_factory=dict)


class Store:
    """A directory of tables that supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self._log = f"{self.path}/_commits"

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self._commit_id(label) is not None

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        label: str | None = None,
        replacing: Mapping[Table, Collection[str]] | None = None,
        arranged: Collection[Table] = (),
    ) -> str:
        """Atomically append rows to tables unless ``label`` already exists, and return the label.

        Partitions in ``replacing`` are overwritten in the same commit. Data for tables in
        ``arranged`` is already clustered into a few partitions per task and is not reshuffled.
        """
        label = label or uuid.uuid4().hex
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '.', '_' and '-': {label!r}"
            )
        if not self.has(label):
            superseded = {
                table: self._live(table, replacing[table]) for table in replacing or {}
            }
            self._write(changes, label, superseded, arranged)
        return label

    def compact(self, table: Table, partitions: Column | None = None) -> None:
        """Compact the partitions matching a partition filter, or the whole table by default.

        The previous directories, with their small files and old row versions, are no longer read.
        """
        df = (
            self.read(table)
            if partitions is None
            else self.read(table).filter(partitions)
        )
        self.commit({table: df}, replacing={table: table.partitions_of(df)})

    def tidy(self, tables: Iterable[Table]) -> None:
        """Compact the recent commits of each partition that has reached the compaction threshold.

        Streaming jobs call this after every batch. Older, larger commits are skipped, so directory
        count per partition and write amplification both grow logarithmically with the commit count.
        """
        for table in tables:
            to_compact = {
                part: _select_commits_to_compact(commits)
                for part, commits in self._live(table).items()
            }
            if any(to_compact.values()):
                df = self._scan(table, self._folders(table, to_compact))
                compacted_df = get_latest_versions(df, table) if table.key else df
                self._write(
                    {table: compacted_df}, uuid.uuid4().hex, {table: to_compact}
                )

    def read(
        self,
        table: Table,
        label: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current table or ``partitions``, or the rows written by commit ``label``."""
        if label is not None:
            commit_dir = f"{self.path}/{table.name}/commit={self._commit_id(label)}"
            return self._scan(
                table, [commit_dir] if storage.exists(commit_dir) else []
            ).drop("commit_no")
        live = {
            part: list(commits)
            for part, commits in self._live(table, partitions).items()
        }
        to_merge = {
            part: live.pop(part) for part in list(live) if table.key and live[part][1:]
        }
        passthrough_df = self._scan(table, self._folders(table, live)).drop("commit_no")
        if not to_merge:
            return passthrough_df
        # A partition's first commit usually holds most of its rows. With a small delta, the
        # anti-join avoids shuffling them.
        base_df, delta_df = (
            self._scan(
                table,
                self._folders(
                    table, {part: to_merge[part][commit_range] for part in to_merge}
                ),
            )
            for commit_range in (slice(1), slice(1, None))
        )
        unchanged_df = base_df.join(delta_df, table.full_key, "left_anti").drop(
            "commit_no"
        )
        return (
            get_latest_versions(delta_df, table)
            .unionByName(unchanged_df)
            .unionByName(passthrough_df)
        )

    def versions(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return all row versions in the live commits, each with its ``commit_no``."""
        return self._scan(table, self._folders(table, self._live(table, partitions)))

    def _write(
        self,
        changes: Mapping[Table, DataFrame],
        label: str,
        superseded: Mapping[Table, dict],
        arranged: Collection[Table] = (),
    ) -> None:
        head = self._head()
        commit_id = f"{head.commits:08d}-{uuid.uuid4().hex[:12]}-{label}"

        def write_table(table: Table) -> list[str]:
            df = changes[table].to(StructType.fromDDL(table.schema))
            partition_cols = [table.partition_by] if table.partition_by else []
            if table not in arranged and (partition_cols or table in superseded):
                df = df.hint("rebalance", *partition_cols)
            commit_dir = f"{self.path}/{table.name}/commit={commit_id}"
            versioned_df = df.withColumn("commit_no", F.lit(head.commits))
            versioned_df.write.partitionBy(*partition_cols).parquet(commit_dir)
            return (
                [name.split("=")[1] for name in storage.names(commit_dir)]
                if partition_cols
                else [UNPARTITIONED]
            )

        for table, written_partitions in zip(
            changes, run_concurrently(self.spark, write_table, changes)
        ):
            live, to_remove = head.live.setdefault(table.name, {}), superseded.get(
                table, {}
            )
            weights = {
                part: sum(map(live[part].pop, commits))
                for part, commits in to_remove.items()
            }
            for part in written_partitions:
                live.setdefault(part, {})[commit_id] = weights.get(part) or 1

        storage.make_folder(self._log)
        # The head stores its own label, so that label needs a marker only when the head advances.
        if head.label is not None:
            storage.write_text(f"{self._log}/label-{head.label}", head.commit_id)
        new_head = _Snapshot(head.commits + 1, label, commit_id, head.live)
        storage.write_text(f"{self._log}/head.json", json.dumps(asdict(new_head)))

    def _head(self) -> _Snapshot:
        return _Snapshot(
            **json.loads(storage.read_text(f"{self._log}/head.json") or "{}")
        )

    def _commit_id(self, label: str) -> str | None:
        head = self._head()
        if head.label == label:
            return head.commit_id
        return storage.read_text(f"{self._log}/label-{label}")

    def _live(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> dict[str, dict[str, int]]:
        live = self._head().live.get(table.name, {})
        return {
            part: live[part]
            for part in live
            if partitions is None or part in partitions
        }

    def _folders(self, table: Table, commits: Mapping[str, Iterable[str]]) -> list[str]:
        root = f"{self.path}/{table.name}"
        return [
            f"{root}/commit={commit_id}/{part and f'{table.partition_by}={part}'}"
            for part in commits
            for commit_id in commits[part]
        ]

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{table.schema}, commit_no int")
        if paths:
            reader = reader.option("basePath", f"{self.path}/{table.name}")
        df = reader.parquet(*map(storage.literal_path, paths))
        return df.select(*StructType.fromDDL(table.schema).names, "commit_no")


def _select_commits_to_compact(commits: dict[str, int]) -> dict[str, int]:
    """Return the longest suffix of commits weighing at least ``CROWD`` times its first commit."""
    entries = list(commits.items())
    for start, (_, weight) in enumerate(entries):
        if sum(entry_weight for _, entry_weight in entries[start:]) >= CROWD * weight:
            return dict(entries[start:])
    return {}


def get_latest_versions(versions_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate ``Store.versions`` of a keyed table, keeping the latest row per key."""
    columns = [name for name in versions_df.columns if name != "commit_no"]
    value_cols = [name for name in columns if name not in table.full_key]
    latest_values = [F.max_by(name, "commit_no").alias(name) for name in value_cols]
    return versions_df.groupBy(*table.full_key).agg(*latest_values).select(*columns)
