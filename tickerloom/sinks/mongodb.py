"""MongoDB sink. Requires the MongoDB Spark connector and the `spark.mongodb.write.connection.uri` setting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def build_write_options(
    database: str, collection: str, keys: Sequence[str] = ()
) -> dict[str, str]:
    """Build connector options for inserts, or for field-level upserts if `keys` is given."""
    base_options = {"database": database, "collection": collection}
    if not keys:
        return base_options | {"operationType": "insert"}
    return base_options | {
        "operationType": "update",
        "idFieldList": ",".join(keys),
        "upsertDocument": "true",
    }


def write_collection(
    df: DataFrame, database: str, collection: str, keys: Sequence[str] = ()
) -> None:
    """Write `df` to a collection. Idempotent with `keys`; otherwise task retries and reruns insert duplicates."""
    df.write.save(
        format="mongodb",
        mode="append",
        **build_write_options(database, collection, keys),
    )
