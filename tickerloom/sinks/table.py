"""A merge-on-read Parquet table that supports upserts.

Parquet files are immutable, so each write creates a new numbered version directory, and reads resolve each key to its
latest row. Write cost is proportional to the number of changed rows. A version is committed only once a manifest
references it, so an interrupted write is invisible to readers and safe to retry. Files are never deleted. Concurrent
writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from tickerloom import folders
from tickerloom.operators.keyed import CHANGED_OUTCOMES, merge_upsert_batch, keep_latest
from tickerloom.operators.selection import build_pushdown_filter
from tickerloom.runtime import cached, reliable_checkpoint, create_local_df
from tickerloom.sinks.journal import Journal

MANIFEST_DIR = "_manifests"
# Number of similarly sized versions to compact into one. Keeps a streaming table at a few dozen directories to scan.
FOLD_VERSIONS = 16
# Use small pages for finer data skipping: a Parquet page is the smallest unit that a scan can read or skip.
CLUSTERED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


class IdempotencyKey(NamedTuple):
    """Identifies a write that must be applied at most once. A writer may retry only its latest batch."""

    writer: str
    batch: int = 0


IMPORT_IDEMPOTENCY_KEY = IdempotencyKey("import")


class TableVersion(NamedTuple):
    """A version's directory name and the number of writes compacted into it."""

    name: str
    writes: int


@dataclass
class Table:
    """A table stored at `path`. With `keys` it holds one row per key; without, writes are appends.

    `schema` is required only to read a table that has never been written. `clustered_by` names a column, typically a
    date, that is constant for each key and spans a narrow range within a batch. Files are sorted by it, so batch
    lookups can skip most of the data. Set `insert_only` if no key is ever written twice, to skip the merge on read.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    schema: StructType | str | None = None
    clustered_by: str | None = None
    insert_only: bool = False

    def __post_init__(self) -> None:
        self.keys, self._manifests = list(self.keys), Journal(
            self.spark, f"{self.path}/{MANIFEST_DIR}"
        )
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table using the keys and layout recorded in its manifest."""
        return cls(
            spark,
            path,
            **Journal(spark, f"{path}/{MANIFEST_DIR}").last().get("layout", {}),
        )

    def revision(self) -> int:
        """Return the revision number, which starts at 0 and increases with every commit."""
        return self._manifests.last_number()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.revision() > 0

    def read(self, where: Column | None = None) -> DataFrame:
        """Read a snapshot that is isolated from later writes. `where` may filter on the key and clustering columns."""
        return self._merge(
            self.live_versions(),
            lambda rows: rows if where is None else rows.filter(where),
        )

    def lookup(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in `batch_df`, which should be cached or materialized.

        Running an action on the batch first also gives Spark its size statistics, so a small batch is broadcast and
        the table is not shuffled.
        """
        versions = self.live_versions()
        if not versions:
            return self._scan()
        pushdown_filter = lit(True)
        if self.clustered_by:
            pushdown_filter = build_pushdown_filter(batch_df, self.clustered_by)
        else:
            batch_df.count()
        keys_df = batch_df.select(*self.keys)
        return self._merge(
            versions,
            lambda rows: rows.filter(pushdown_filter).join(
                keys_df, self.keys, "left_semi"
            ),
        )

    def write(self, rows: DataFrame, label: IdempotencyKey | None = None) -> DataFrame:
        """Write `rows`, replacing any stored rows with the same key, and return the written rows.

        `rows` must be unique by key. Retrying with the same idempotency key (`label`) returns the rows from the
        original write.
        """
        written_df = self._scan(self._labelled(label) or self._add_version(rows, label))
        self._fold_small_versions()
        return written_df

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the written rows."""
        return self._scan(self._add_version(rows, replaced=self.live_versions()))

    def insert_new(
        self, rows: DataFrame, label: IdempotencyKey | None = None
    ) -> DataFrame:
        """Insert and return the rows whose keys are not yet in the table. `rows` must be unique by key."""
        if self._labelled(label) or not self.exists():
            return self.write(rows, label)
        with cached(rows):
            return self.write(
                rows.join(self.lookup(rows).select(*self.keys), self.keys, "left_anti"),
                label,
            )

    def import_once(self, rows: DataFrame) -> None:
        """Insert rows with new keys as a one-time backfill. Does nothing if an import was already committed."""
        if not self._labelled(IMPORT_IDEMPOTENCY_KEY):
            self.insert_new(rows, IMPORT_IDEMPOTENCY_KEY)

    def upsert(
        self, batch_df: DataFrame, update_conditions: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Upsert a materialized batch column by column (see `merge_upsert_batch`) and return each key's outcome.

        Only inserted and modified rows are written, so replaying a batch adds no rows.
        """
        merged_df = merge_upsert_batch(
            self.lookup(batch_df), batch_df, self.keys, update_conditions
        )
        if not self.exists():
            return self.write(merged_df.drop("outcome")).select(
                *self.keys, lit("inserted").alias("outcome")
            )
        merged_df = reliable_checkpoint(merged_df)
        self.write(
            merged_df.filter(col("outcome").isin(*CHANGED_OUTCOMES)).drop("outcome")
        )
        return merged_df.select(*self.keys, "outcome")

    def compact(self) -> list[str]:
        """Compact the table into a single version and return the paths of its obsolete subdirectories.

        Delete them only after every job that used the table has finished cleanly: a failed stream reads them on
        restart to recover the output of its last batch.
        """
        if len(self.live_versions()) > 1:
            rows = self.read()
            self.replace(
                rows.repartitionByRange(self.clustered_by, *self.keys)
                if self.clustered_by
                else rows
            )
        live_dirs = {MANIFEST_DIR, *(version.name for version in self.live_versions())}
        return [
            f"{self.path}/{name}"
            for name in folders.entries(self.spark, self.path)
            if name not in live_dirs
        ]

    def live_versions(self) -> list[TableVersion]:
        """Return the versions in the current manifest, oldest first."""
        return [
            TableVersion(*version)
            for version in self._manifests.last().get("versions", [])
        ]

    def _labelled(self, label: IdempotencyKey | None) -> str | None:
        last_batch, version_name = (
            self._manifests.last()
            .get("writers", {})
            .get(label and label.writer, (None, None))
        )
        if version_name and label.batch < last_batch:
            raise ValueError(
                f"{self.path} already has batch {last_batch} of {label.writer}; {label.batch} is too old"
            )
        return version_name if version_name and label.batch == last_batch else None

    def _scan(self, *version_names: str) -> DataFrame:
        if self.schema is None and not version_names:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = self.schema or StructType.fromJson(self._manifests.last()["schema"])
        paths = [f"{self.path}/{name}" for name in version_names]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _merge(
        self,
        versions: Sequence[TableVersion],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the latest row per key across `versions`.

        The oldest version is usually by far the largest, so it is only anti-joined against the newer ones.
        """
        version_names = [version.name for version in versions]
        if len(version_names) < 2 or self.insert_only or not self.keys:
            rows = self._scan(*version_names)
            return filter_fn(rows).select(*rows.columns)
        base_df = self._scan(version_names[0])
        version_number = regexp_extract(
            "_metadata.file_path", r"/(\d{10})-[^/]+/[^/]+$", 1
        ).cast("bigint")
        changes_df = filter_fn(
            self._scan(*version_names[1:]).withColumn("_version", version_number)
        )
        unchanged_df = filter_fn(base_df).join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        latest_df = (
            changes_df
            if len(version_names) == 2
            else keep_latest(changes_df, self.keys, "_version")
        )
        return unchanged_df.unionByName(latest_df.drop("_version")).select(
            *base_df.columns
        )

    def _add_version(
        self,
        rows: DataFrame,
        label: IdempotencyKey | None = None,
        replaced: Sequence[TableVersion] = (),
    ) -> str:
        new_version = TableVersion(
            f"{self.revision() + 1:010d}-{uuid.uuid4().hex}",
            sum(old.writes for old in replaced) or 1,
        )
        self.schema = self.schema or rows.schema
        rows = rows.select(*self.schema.names)
        writer = rows.write
        if self.clustered_by:
            writer = rows.sortWithinPartitions(self.clustered_by).write.options(
                **CLUSTERED_WRITE_OPTIONS
            )
        writer.parquet(f"{self.path}/{new_version.name}")
        writer_commits = self._manifests.last().get("writers", {})
        manifest = {
            "layout": {
                "keys": self.keys,
                "clustered_by": self.clustered_by,
                "insert_only": self.insert_only,
            },
            "schema": self.schema.jsonValue(),
            "versions": [
                *(
                    version
                    for version in self.live_versions()
                    if version not in replaced
                ),
                new_version,
            ],
            "writers": (
                writer_commits | {label.writer: (label.batch, new_version.name)}
                if label
                else writer_commits
            ),
        }
        self._manifests.append(manifest)
        return new_version.name

    def _fold_small_versions(self) -> None:
        """Run size-tiered compaction on all but the oldest version, keeping write amplification low."""
        while (
            len(recent_versions := self.live_versions()[1:][-FOLD_VERSIONS:])
            == FOLD_VERSIONS
        ):
            if recent_versions[0].writes >= FOLD_VERSIONS * recent_versions[-1].writes:
                return
            self._add_version(self._merge(recent_versions), replaced=recent_versions)
