"""Helpers for writing job outputs and building reports."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from datalathe.runtime import collect_bounded
from datalathe.sources.delimited import write_csv
from datalathe.sources.json_files import write_json_value

MAX_REPORT_ROWS = 10_000
Report = dict[str, Any]


@dataclass(frozen=True)
class Output:
    """A folder of named results. Writing a name that already exists is an error; nothing is ever replaced."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` and return a DataFrame that reads it back, to avoid recomputation downstream."""
        path = self.path(f"{name}.parquet")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write ``<name>.csv`` with a header."""
        write_csv(df, self.path(f"{name}.csv"))

    def json(self, name: str, value: Any) -> None:
        """Write a small value as ``<name>.json``."""
        write_json_value(self.spark, value, self.path(f"{name}.json"))


def collect_rows(df: DataFrame) -> list[Report]:
    """Collect a small DataFrame to the driver as a list of dictionaries."""
    return [
        row.asDict() for row in collect_bounded(df, MAX_REPORT_ROWS, "rows in a report")
    ]


def collect_first_row(df: DataFrame) -> Report | None:
    """Return the first row as a dictionary, or None if the DataFrame is empty."""
    row = df.first()
    return None if row is None else row.asDict()
