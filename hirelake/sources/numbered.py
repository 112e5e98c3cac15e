"""Parquet tables that grow by numbered parts.

A part belongs to one run or micro-batch. It lies in a folder of its own and
counts from the moment its write has finished, so readers never see half a
part. Writing a part that exists changes nothing: a repeated run stores
nothing twice. A part can be replaced as a whole: its newest edition is read
and the others stay where they are. Nothing is ever removed; what a broken
write leaves behind is not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _edition(folder: str) -> int:
    """How often the part had been replaced when this folder was written."""
    number, dash, _ = folder.rsplit("/", 1)[1].partition("-")
    return int(number) if dash else 0


class NumberedTable:
    """A table at path whose parts either add up (`read_all`) or replace each other (`read_latest`)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def parts(self) -> dict[int, str]:
        """Folder of every finished part by number."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path
        files = hadoop(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        done = files.globStatus(hadoop(f"{self.path}/part-*/*/_SUCCESS")) or []
        found: dict[int, str] = {}
        for folder in sorted(status.getPath().getParent().toString() for status in done):
            number = int(folder.rsplit("/", 2)[1].removeprefix("part-"))
            if number not in found or _edition(folder) > _edition(found[number]):
                found[number] = folder
        return dict(sorted(found.items()))

    def write(self, rows: DataFrame, number: int) -> None:
        """Store rows as part `number`, unless that part exists."""
        if number not in self.parts():
            self._write(rows, number, 0)

    def replace(self, rows: DataFrame, number: int) -> None:
        """Store rows as part `number` in place of what it held."""
        current = self.parts().get(number)
        self._write(rows, number, _edition(current) + 1 if current else 0)

    def _write(self, rows: DataFrame, number: int, edition: int) -> None:
        rows.write.parquet(f"{self.path}/part-{number:012d}/{edition:06d}-{uuid.uuid4().hex}")

    def read_part(self, number: int) -> DataFrame | None:
        """Rows of one part, or None if it was never written."""
        folder = self.parts().get(number)
        return self.spark.read.parquet(folder) if folder else None

    def read_all(self, before: int | None = None) -> DataFrame | None:
        """Rows of all parts (with a number under `before`), or None without parts."""
        chosen = [folder for n, folder in self.parts().items() if before is None or n < before]
        return self.spark.read.parquet(*chosen) if chosen else None

    def read_latest(self, before: int | None = None) -> DataFrame | None:
        """Rows of the newest part (with a number under `before`), or None without parts."""
        chosen = [folder for n, folder in self.parts().items() if before is None or n < before]
        return self.spark.read.parquet(chosen[-1]) if chosen else None
