"""Field-wise merging that gives the same record in whatever order and batches its updates arrive.

Beside its values, a record keeps in `set_by` the position of the update that last set each of them. Merging takes,
field by field, the value with the greatest position. That is an ordinary aggregate, so it is partial before the
shuffle, and a record may get any number of updates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_contains_key, max_by, struct, when

from tickerloom.functions.json_values import cast_strict
from tickerloom.operators.columns import alias_columns
from tickerloom.sinks.table import IdempotencyKey, Table

# For each column of a record: the payload field that sets it, if any does, and its type.
Payload = Mapping[str, tuple[str | None, str]]

POSITION_TYPE = (
    "struct<streamed: boolean, offset: bigint, partition_no: int, topic: string>"
)


def _build_position(
    streamed: bool, offset: Column, partition_no: Column, topic: Column
) -> Column:
    return struct(lit(streamed), offset, partition_no, topic).cast(POSITION_TYPE)


def _build_update_columns(
    payload: Payload, sets: Mapping[str, tuple[Column, Column]], streamed: bool
) -> list[Column]:
    """The columns of an update, from the value and position of each column that it may set."""
    unset = {
        name: (lit(None).cast(kind), lit(None).cast(POSITION_TYPE))
        for name, (_, kind) in payload.items()
    }
    values, set_by = (
        {name: pair[part] for name, pair in {**unset, **sets}.items()}
        for part in range(2)
    )
    origin = {
        "messages": lit(int(streamed)).cast("bigint"),
        "loaded": lit(not streamed),
    }
    return alias_columns(values | {"set_by": struct(*alias_columns(set_by))} | origin)


def build_record_schema(payload: Payload) -> str:
    """The columns that a record has beside its key."""
    values = ", ".join(f"{name} {kind}" for name, (_, kind) in payload.items())
    set_by = ", ".join(f"{name}: {POSITION_TYPE}" for name in payload)
    return f"{values}, set_by struct<{set_by}>, messages bigint, loaded boolean"


def message_position() -> Column:
    """A message's place in the order in which messages apply."""
    return _build_position(True, col("msg_offset"), col("partition_no"), col("topic"))


def streamed_update_columns(payload: Payload) -> list[Column]:
    """The columns of the update that a decoded message makes.

    A field that is present sets its column, to null if it is of the wrong type. An absent field sets nothing.
    """
    fields = col("fields")
    position = message_position()
    sets = {
        name: (
            cast_strict(fields[field], kind),
            when(map_contains_key(fields, field), position),
        )
        for name, (field, kind) in payload.items()
        if field
    }
    return _build_update_columns(payload, sets, streamed=True)


def build_batch_updates(
    rows: DataFrame, keys: Sequence[str], payload: Payload, version: Column
) -> DataFrame:
    """The updates that batch-loaded rows make to the columns they have. They rank below messages, then by `version`."""
    position = _build_position(False, version, lit(0), lit(""))
    sets = {name: (col(name), position) for name in payload if name in rows.columns}
    return rows.select(*keys, *_build_update_columns(payload, sets, streamed=False))


def merge_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One record per key from any number of updates and earlier records."""
    columns = updates.schema["set_by"].dataType.names
    return updates.groupBy(*keys).agg(
        *(max_by(name, f"set_by.{name}").alias(name) for name in columns),
        struct(*(F.max(f"set_by.{name}").alias(name) for name in columns)).alias(
            "set_by"
        ),
        F.sum("messages").alias("messages"),
        F.max("loaded").alias("loaded"),
    )


def apply_updates(
    table: Table, updates: DataFrame, label: IdempotencyKey | None = None
) -> None:
    """Merge cached or stored updates into the records that they touch."""
    touched = table.lookup(updates)
    table.write(
        merge_updates(
            touched.unionByName(updates.select(*touched.columns)), table.keys
        ),
        label,
    )
