"""An append-only, single-writer metadata log stored alongside the data."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from tickerloom import folders


class Journal:
    """A log of immutable JSON entries, committed atomically as files numbered from 1.

    Finding the latest entry does not require a directory listing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known = 0

    def _path(self, seq_num: int) -> str:
        return f"{self.folder}/{seq_num}.json"

    def last_number(self) -> int:
        """Find the latest sequence number by exponential search, or 0 if the log is empty. Thread-safe."""
        seq_num, step = self._known, 1
        while step:
            found = folders.exists(self.spark, self._path(seq_num + step))
            seq_num, step = (
                (seq_num + step, step * 2) if found else (seq_num, step // 2)
            )
        self._known = seq_num
        return seq_num

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        seq_num = self.last_number()
        return (
            json.loads(folders.read_text(self.spark, self._path(seq_num)))
            if seq_num
            else {}
        )

    def append(self, entry: dict) -> int:
        """Append an entry and return its sequence number."""
        temp_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        seq_num = self.last_number() + 1
        folders.write_text(self.spark, temp_path, json.dumps(entry))
        folders.move(self.spark, temp_path, self._path(seq_num))
        return seq_num
