"""Tables that are filled day by day and keep every finished day.

A load writes its days to a folder of its own and then names them in a manifest
with the time of their commit marker.  Readers see each day's latest load.  So
a day that is loaded again is replaced as a whole, even by no rows; a frame
that was read before keeps its files; and after a stop only the days without a
finished load, or with a newer marker, are loaded.
"""

from __future__ import annotations

import datetime as dt_
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.sources import sinks as S

MANIFEST_SCHEMA = "dt date, marker string, load string, loaded_at timestamp"


class DayTables:
    """One or more tables below ``root``, loaded together day by day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _current(self) -> dict[dt_.date, tuple[str, str]]:
        """Marker and load of every loaded day: one entry per day."""
        manifest = S.read_if_exists(self.spark, f"{self.root}/manifest", MANIFEST_SCHEMA)
        latest = manifest.groupBy("dt").agg(F.max_by(F.struct("marker", "load"), "loaded_at").alias("now"))
        return {r["dt"]: (r["now"]["marker"], r["now"]["load"]) for r in latest.collect()}

    def missing(self, markers: Mapping[dt_.date, str]) -> list[dt_.date]:
        """Days that are not loaded yet, or whose marker was written again since."""
        current = self._current()
        return sorted(d for d, marker in markers.items() if d not in current or current[d][0] != marker)

    def load(self, tables: Mapping[str, DataFrame], markers: Mapping[dt_.date, str]) -> None:
        """Write the days of ``markers``; each table has a ``dt`` column and holds only these days."""
        name = f"load-{uuid.uuid4().hex}"
        for table, rows in tables.items():
            rows = rows.hint("rebalance", "dt")  # few files for each day, however the rows come; large days are split
            rows.write.partitionBy("dt").parquet(f"{self.root}/{table}/load={name}")
        done = self.spark.createDataFrame([(d, m, name) for d, m in markers.items()], "dt date, marker string, load string")
        S.append_table(done.withColumn("loaded_at", F.current_timestamp()), f"{self.root}/manifest")

    def read(self, table: str, schema: str, days: Iterable[dt_.date]) -> DataFrame:
        """The loaded rows of ``days``; other days and replaced loads are pruned from the scan."""
        current = self._current()
        wanted = [f"{current[d][1]}/{d.isoformat()}" for d in sorted(days) if d in current]
        if not wanted:
            return self.spark.createDataFrame([], f"{schema}, dt date")
        rows = self.spark.read.schema(f"{schema}, load string, dt date").parquet(f"{self.root}/{table}")
        return rows.where(F.concat_ws("/", "load", F.col("dt").cast("string")).isin(wanted)).drop("load")
