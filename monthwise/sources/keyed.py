"""Tables whose rows are replaced by key, on plain files.

Changes are written as numbered versions beside a snapshot. Reading takes each
key's rows from the newest version that has it. Compaction writes a new
snapshot; it counts from the moment that Spark marks it as complete, so a stop
halfway leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class KeyedTable:
    """Rows at ``path`` that belong together by ``keys``, which are never NULL.

    Files that a compaction made superfluous stay, as readers may still use
    them; ``obsolete`` names their folders.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys

    def _complete(self, kind: str) -> list[int]:
        """Version numbers of the completely written snapshots or changes, in order."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.path}/{kind}")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted(int(n.split("=")[1]) for n in names if n.startswith("version=") and files.exists(path(f"{self.path}/{kind}/{n}/_SUCCESS")))

    def _read(self, kind: str, versions: list[int]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.path}/{kind}").parquet(*[f"{self.path}/{kind}/version={v}" for v in versions])

    def next_version(self) -> int:
        return max([-1, *self._complete("changes"), *self._complete("snapshots")]) + 1

    def put(self, version: int, rows: DataFrame) -> None:
        """Replace all rows of the keys in ``rows``. Writing a version again replaces it."""
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/version={version}")

    def changes(self, version: int) -> DataFrame:
        """The rows that one version brought."""
        return self._read("changes", [version]).drop("version")

    def tail(self) -> list[int]:
        """Versions that the newest snapshot doesn't have yet."""
        base = max(self._complete("snapshots"), default=-1)
        return [v for v in self._complete("changes") if v > base]

    def read(self) -> DataFrame | None:
        """The current rows; None if nothing was ever written."""
        snapshots, tail = self._complete("snapshots"), self.tail()
        current = self._read("snapshots", snapshots[-1:]).drop("version") if snapshots else None
        if not tail:
            return current
        changed = self._read("changes", tail)
        newest = F.max("version").over(Window.partitionBy(*self.keys))
        changed = changed.withColumn("_newest", newest).where("version = _newest").drop("version", "_newest")
        if current is None:
            return changed
        return current.join(changed.select(*self.keys).distinct(), self.keys, "left_anti").unionByName(changed)

    def compact(self) -> None:
        """Write all current rows as the newest snapshot."""
        if tail := self.tail():
            self.read().write.mode("overwrite").parquet(f"{self.path}/snapshots/version={tail[-1]}")

    def obsolete(self) -> list[str]:
        """Folders that the newest snapshot has replaced."""
        snapshots = self._complete("snapshots")
        old = [f"snapshots/version={v}" for v in snapshots[:-1]]
        return [f"{self.path}/{f}" for f in old + [f"changes/version={v}" for v in self._complete("changes") if snapshots and v <= snapshots[-1]]]
