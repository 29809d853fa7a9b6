"""Delete what later batches of a stream replace."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on whatever file system it lies; only for folders that the caller wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class ReplacedPartitions:
    """Partitions of a table whose newest version each batch writes under its own number.

    A batch may be repeated after a stop, and then reads the versions before it. So what a
    batch replaced goes when a later one begins. Only versions of this run are deleted.
    """

    def __init__(self, spark: SparkSession, table: str, key: str):
        self.spark, self.table, self.key = spark, table.rstrip("/"), key
        self.newest: dict[str, int] = {}
        self.replaced: list[tuple[int, str]] = []  # the batch that replaced a folder, and the folder

    def begin_batch(self, batch_id: int) -> None:
        """Delete what earlier batches replaced."""
        for replaced_by, path in self.replaced:
            if replaced_by < batch_id:
                remove_folder(self.spark, path)
        self.replaced = [r for r in self.replaced if r[0] >= batch_id]

    def wrote(self, batch_id: int, partitions: Iterable) -> None:
        """Note the partitions that a batch wrote."""
        for partition in partitions:
            old = self.newest.get(partition, batch_id)
            if old != batch_id:
                self.replaced.append((batch_id, f"{self.table}/batch_id={old}/{self.key}={partition}"))
            self.newest[partition] = batch_id
