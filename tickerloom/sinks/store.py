"""The output directory for a job's tables and exports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if
from pyspark.sql.types import StructType

from tickerloom.functions.json_values import WRITE_OPTIONS
from tickerloom.runtime import new_run_dir
from tickerloom.sinks.table import Table

# Use standard CSV quoting and preserve whitespace so that other tools can read the files and values round-trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Store:
    """Tables and exports under `root`. Without a root, a new folder under `spark.checkpoint.dir` is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_run_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table or directory."""
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """Return a unique subdirectory path under `name`, timestamped so that paths sort chronologically."""
        return f"{self.path(name)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        **layout,
    ) -> Table:
        """Return a handle to the named table, which need not exist yet. See `Table` for the arguments."""
        return Table(self.spark, self.path(name), keys, schema, **layout)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of an existing table."""
        return Table.open(self.spark, self.path(name)).read()

    def compact(self, name: str) -> list[str]:
        """Compact a table into a single version and return its obsolete subdirectories. See `Table.compact`."""
        return Table.open(self.spark, self.path(name)).compact()

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a result table with `rows` and return the written rows."""
        return self.table(name).replace(rows)

    def export_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write CSV files with a header to a new subdirectory of `name`, and return the rows read back from them.

        The files are splittable unless a value contains a line break, which requires `multiLine` mode.
        """
        path = self.new_path(name)
        observation = Observation()
        row_text = concat_ws(
            "", *(col_name for col_name, dtype in rows.dtypes if dtype == "string")
        )
        rows.observe(
            observation, count_if(row_text.rlike("[\r\n]")).alias("broken")
        ).write.csv(path, **CSV_OPTIONS)
        return self.spark.read.csv(
            path, rows.schema, multiLine=observation.get["broken"] > 0, **CSV_OPTIONS
        )

    def export_json(self, name: str, rows: DataFrame) -> DataFrame:
        """Write JSON Lines files to a new subdirectory of `name`, and return the rows read back from them."""
        path = self.new_path(name)
        rows.write.options(**WRITE_OPTIONS).json(path)
        return self.spark.read.json(path, rows.schema)
