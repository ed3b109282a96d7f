"""Store intermediate tables on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickerloom import folders
from tickerloom.runtime import new_run_dir, setting

# A row can be megabytes in size. Checking the row group size from the first row bounds writer and reader memory.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
# A kernel's memory usage is a multiple of its batch size.
BATCH_BYTES = 8 << 20
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


class BucketSpec(NamedTuple):
    """Bucket count and column of a hash-bucketed table. Grouping by the bucket column needs no shuffle."""

    count: int
    column: str


class Workspace:
    """A folder of named Parquet tables; by default a new one in `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.is_scratch = folder is None
        self.folder = new_run_dir(spark) if folder is None else folder

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    @contextmanager
    def _writer(self, rows: DataFrame) -> Iterator[DataFrameWriter]:
        with ExitStack() as stack:
            for key, value in WRITE_SETTINGS.items():
                stack.enter_context(setting(self.spark, key, value))
            yield rows.write.format("parquet").options(**PARQUET_OPTIONS)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary catalog table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        """
        name = f"tickerloom_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new table, clean up the resulting shuffle files, and read the table back."""
        with self._writer(rows) as writer:
            writer.save(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_buckets(
        self, name: str, rows: DataFrame, bucket_spec: BucketSpec, partition_by: str
    ) -> None:
        """Write `rows` to a new bucketed table partitioned by `partition_by`."""
        with self._writer(rows) as writer, self._catalog_name() as table_name:
            writer.partitionBy(partition_by).bucketBy(*bucket_spec).saveAsTable(
                table_name, path=self._address(name)
            )

    def read_buckets(
        self, name: str, schema: str, bucket_spec: BucketSpec
    ) -> DataFrame:
        """Read one partition directory of a bucketed table, with one Spark partition per bucket."""
        with self._catalog_name() as table_name:
            storage_clause = f"USING parquet CLUSTERED BY ({bucket_spec.column}) INTO {bucket_spec.count} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION {{path}}",
                path=self._address(name),
            )
            return self.spark.table(table_name)

    def write_by_key(
        self, name: str, rows: DataFrame, bucket_spec: BucketSpec
    ) -> DataFrame:
        """Shuffle `rows` once into a new bucketed table and read it back. Joins on the bucket column don't reshuffle it."""
        with self._writer(
            rows.repartition(*bucket_spec)
        ) as writer, self._catalog_name() as table_name:
            writer.bucketBy(*bucket_spec).saveAsTable(
                table_name, path=self._address(name)
            )
            return self.spark.table(table_name)

    def _address(self, name: str) -> str:
        file_system, hadoop_path = folders.resolve_hadoop_path(
            self.spark, self.path(name)
        )
        return file_system.makeQualified(hadoop_path).toString()

    def release(self, name: str) -> None:
        """Delete a table that is no longer needed. This is a no-op if the caller supplied the workspace's `folder`."""
        if self.is_scratch:
            file_system, hadoop_path = folders.resolve_hadoop_path(
                self.spark, self.path(name)
            )
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table and read it back, so that they are computed only once."""
    return Workspace(rows.sparkSession).write("rows", rows)
