"""Output sinks: keyed Parquet tables, file exports, message topics and MongoDB."""
