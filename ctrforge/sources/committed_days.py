"""A stream of the days that are committed below a folder of day directories.

Its offset is the list of days whose ``_SUCCESS`` marker has been seen.  So a
micro-batch is the days between two such lists, whatever order they are
committed in, and a restarted query plans an unfinished batch with the same days
again.  The source names the days only; Spark's text reader reads their lines.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType


def _digits(files: fs.FileSystem, folders: list[str], width: int) -> list[str]:
    """The folders directly below ``folders`` whose names are numbers of ``width`` digits."""
    below = [f for folder in folders for f in files.get_file_info(fs.FileSelector(folder, allow_not_found=True))]
    named = lambda name: len(name) == width and name.isascii() and name.isdigit()
    return [f.path for f in below if f.type == fs.FileType.Directory and named(f.base_name)]


def marked_days(directory: str) -> list[str]:
    """Days ``yyyy/MM/dd`` below ``directory`` that hold a marker, in order.

    Only directories are listed, never a day's files.
    """
    local = directory.startswith(("/", "file:"))
    files, root = (fs.LocalFileSystem(), "/" + directory.removeprefix("file:").lstrip("/")) if local else fs.FileSystem.from_uri(directory)
    found = [root]
    for width in (4, 2, 2):
        found = _digits(files, found, width)
    markers = files.get_file_info([f"{day}/_SUCCESS" for day in found])
    return sorted("/".join(day.split("/")[-3:]) for day, m in zip(found, markers) if m.type == fs.FileType.File)


class Day(InputPartition):
    def __init__(self, day: str):
        self.day = day


class CommittedDaysReader(DataSourceStreamReader):
    def __init__(self, directory: str):
        self.directory = directory

    def initialOffset(self) -> dict:
        return {"days": []}

    def latestOffset(self) -> dict:
        return {"days": marked_days(self.directory)}

    def partitions(self, start: dict, end: dict) -> list[Day]:
        return [Day(day) for day in sorted(set(end["days"]) - set(start["days"]))]

    def read(self, partition: Day) -> Iterator[tuple]:
        yield (partition.day,)


class CommittedDays(DataSource):
    """``spark.readStream.format("committed_days").load(directory)``: the column ``day`` as ``yyyy/MM/dd``."""

    @classmethod
    def name(cls) -> str:
        return "committed_days"

    def schema(self) -> str:
        return "day string"

    def streamReader(self, schema: StructType) -> CommittedDaysReader:
        return CommittedDaysReader(self.options["path"])


def committed_day_stream(spark: SparkSession, directory: str):
    spark.dataSource.register(CommittedDays)
    return spark.readStream.format("committed_days").load(directory)
