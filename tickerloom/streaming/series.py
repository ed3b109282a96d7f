"""Series storage for incremental processing: a batch reads only the affected rows plus a short lookback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tickerloom.operators.joins import union_all
from tickerloom.runtime import reliable_checkpoint
from tickerloom.sinks.store import Store
from tickerloom.sinks.table import IdempotencyKey


class SeriesTable:
    """A table keyed by its first two columns: the series ID and a calendar-bounded position within the series.

    Files are sorted by position. Each row stores in `context_from` the start position of its lookback window (the
    preceding `context_rows` rows), and a second table stores that value for the last row of each series. This lets a
    batch locate its lookback rows without a backward scan, regardless of gaps in the series or the history's length.
    """

    def __init__(self, store: Store, name: str, schema: str, context_rows: int):
        series_field, position_field, *value_fields = StructType.fromDDL(schema)
        context_field = StructField("context_from", position_field.dataType)
        self.series = series_field.name
        self.position = position_field.name
        self.context_rows = context_rows
        table_schema = StructType(
            [series_field, position_field, *value_fields, context_field]
        )
        self.rows = store.table(
            name, [self.series, self.position], table_schema, clustered_by=self.position
        )
        self.ends = store.table(
            f"{name}_ends", [self.series], StructType([series_field, context_field])
        )

    def _since(self, starts_df: DataFrame) -> DataFrame:
        position_col = col(self.position)
        min_start = starts_df.agg(F.min("start")).first()[0]
        candidates_df = self.rows.read(position_col >= min_start).join(
            starts_df, self.series
        )
        return candidates_df.filter(position_col >= col("start")).drop("start")

    def _earliest(self, rows: DataFrame, column: str) -> DataFrame:
        return reliable_checkpoint(
            rows.groupBy(self.series).agg(F.min(column).alias("start"))
        )

    def around(self, batch_df: DataFrame) -> DataFrame:
        """Return stored rows for each series in the batch, from the lookback of its earliest batch position onward."""
        if not self.rows.exists():
            return self.rows.read()
        batch_starts_df = self._earliest(batch_df, self.position)
        context_starts_df = union_all(
            [self._since(batch_starts_df), self.ends.lookup(batch_starts_df)]
        )
        return self._since(self._earliest(context_starts_df, "context_from"))

    def write(self, rows: DataFrame, label: IdempotencyKey) -> DataFrame:
        """Upsert and return each series from its first `is_new` row on, given `around` output merged with the batch."""
        series_window = Window.partitionBy(self.series).orderBy(self.position)
        window_columns = {
            "context_from": F.min(self.position).over(
                series_window.rowsBetween(-self.context_rows, 0)
            ),
            "is_new": F.max("is_new").over(
                series_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
        written_df = self.rows.write(
            rows.withColumns(window_columns).filter("is_new"), label
        )
        self.ends.write(
            written_df.groupBy(self.series).agg(
                F.max("context_from").alias("context_from")
            ),
            label,
        )
        return written_df.drop("context_from")
