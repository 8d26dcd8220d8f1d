"""Tables that last between runs: every update is written whole, as a new version.

A version is a folder `v<number>-<token>` with two parts: `rows`, and `applied`, the names of the
inputs that the rows hold.  `applied` is written last, so a version counts once it is complete, and
an update that was cut off is simply made again.  Readers of an older version are not disturbed;
removing old versions is left to the table's owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.streaming import storage


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def newest(self) -> str | None:
        """Folder of the last complete version, or None."""
        for name in sorted(storage.child_names(self.spark, self.root), reverse=True):
            if name.startswith("v") and storage.committed(self.spark, f"{self.root}/{name}/applied"):
                return f"{self.root}/{name}"
        return None

    def rows(self) -> DataFrame:
        """The table as of its newest version; empty before the first."""
        version = self.newest()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{version}/rows")

    def applied(self) -> DataFrame:
        version = self.newest()
        if version is None:
            return self.spark.createDataFrame([], "input string")
        return self.spark.read.schema("input string").parquet(f"{version}/applied")

    def write(self, rows: DataFrame, applied: DataFrame | Iterable[str]) -> DataFrame:
        """Store `rows` as the next version and return it."""
        version = self.newest()
        number = int(version.rsplit("/v", 1)[1].split("-")[0]) + 1 if version else 1
        folder = f"{self.root}/v{number:09d}-{uuid.uuid4().hex[:8]}"
        if self.partition_by:
            # Files of one partition value come from few tasks, and a large value is split among several.
            rows = rows.hint("rebalance", *[F.col(c) for c in self.partition_by])
        rows.select(*self.schema.fieldNames()).write.partitionBy(*self.partition_by).parquet(f"{folder}/rows")
        if not isinstance(applied, DataFrame):
            applied = self.spark.createDataFrame([(name,) for name in applied], "input string")
        applied.coalesce(1).write.parquet(f"{folder}/applied")
        return self.rows()


def feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a feed: `input` (path, length and time of change) and `path`; contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    return files.select(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime")).alias("input"), "path")


def update_from_feed(
    table: VersionedTable, path: str, feed_schema: StructType, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Bring `table` up to date with the files under `path` and return it.

    Only files that the newest version does not hold yet are read, and `merge(stored rows, new rows)`
    gives the next version.  Without new files nothing is written.  If a file that was applied has
    changed or is gone, the feed is another one, and the table is built anew from all its files.
    """
    files, applied = feed_files(table.spark, path), table.applied()
    stored = table.rows()
    if applied.join(files, "input", "left_anti").isEmpty():
        new = files.join(applied, "input", "left_anti")
    else:
        new, stored = files, table.spark.createDataFrame([], table.schema)
    paths = [row.path for row in new.select("path").collect()]
    if not paths:
        return stored
    return table.write(merge(stored, table.spark.read.schema(feed_schema).parquet(*paths)), files.select("input"))
