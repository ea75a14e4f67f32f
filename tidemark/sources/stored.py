"""Tables that jobs keep up to date run after run, switched from one state to the next at once.

A stored table is a set of folders that never change, and a list of those that are current. A
job writes new folders first and then a new list. The list is a single row in a single file, so readers
see either all of a run or nothing, and what a failed run left behind is never read. Folders that
are no longer listed stay where they are for readers that began with the older list.
One job at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIST_SCHEMA = "version long, folders array<string>"


class StoredTable:
    """The current folders of a table under ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _latest(self) -> tuple[int, list[str]]:
        try:
            lists = self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/_lists")
            row = lists.orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return (row.version, row.folders) if row else (0, [])

    def folders(self) -> list[str]:
        """The current folders, relative to the table."""
        return self._latest()[1]

    def new_folder(self) -> str:
        """The name of a folder that no run has used."""
        return f"run-{uuid.uuid4().hex[:12]}"

    def publish(self, folders: list[str]) -> None:
        """Make ``folders`` the current ones."""
        row = self.spark.createDataFrame([(self._latest()[0] + 1, folders)], LIST_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/_lists")

    def read(self, schema: str, part: str = "") -> DataFrame:
        """The rows of the current folders, or of the folder ``part`` in each."""
        found = [f"{self.path}/{folder}/{part}".rstrip("/") for folder in self.folders()]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*found) if found else self.spark.createDataFrame([], schema)
