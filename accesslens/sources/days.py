"""Tables kept by day, in which each day is replaced whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.sources.store import files_under, mark_file

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_EMPTY = "none"


class DayTable:
    """A Parquet table under ``path`` with one folder of files for each day.

    Each write puts its rows into a folder of its own, split by day. Only when
    all are there do the days turn to it, one by one: the newest of a day's
    empty files under ``_days`` names the write that holds the day. A run that
    stops midway leaves every day either as it was or as it should be, and a
    further run completes the rest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _current(self) -> dict[str, tuple[int, str]]:
        """For every day, how often it was written, and the write that holds it."""
        found: dict[str, tuple[int, str]] = {}
        for name in files_under(self.spark, f"{self.path}/_days"):
            day, mark = name.rsplit("/", 2)[-2:]
            turn, write = mark.split("-", 1)
            found[day] = max(found.get(day, (0, "")), (int(turn), write))
        return found

    def exists(self) -> bool:
        return bool(self._current())

    def replace(self, rows: DataFrame, day: Column, since: str | None = None) -> None:
        """Replace the days that ``rows`` has, and every other day from ``since`` (yyyy-MM-dd) on, which gets empty.

        Rows whose ``day`` is NULL are kept together, as a day of their own.
        """
        write = uuid.uuid4().hex
        folder = f"{self.path}/writes/{write}"
        rows = rows.select(*self.schema.names, day.cast("string").alias("_day"))
        rows.write.partitionBy("_day").parquet(folder)
        current = self._current()
        new = {name.rsplit("/", 2)[-2].split("=", 1)[1] for name in files_under(self.spark, folder) if "_day=" in name}
        gone = {d for d in current if since is not None and d != _NO_DATE and d >= since} - new
        for name, holder in [*((d, write) for d in sorted(new)), *((d, _EMPTY) for d in sorted(gone))]:
            turn = current.get(name, (0, ""))[0] + 1
            mark_file(self.spark, f"{self.path}/_days/{name}/{turn}-{holder}")

    def read(self) -> DataFrame:
        """All days' present rows."""
        held = [f"{self.path}/writes/{w}/_day={d}" for d, (_, w) in sorted(self._current().items()) if w != _EMPTY]
        if not held:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*held).select(*self.schema.names)
