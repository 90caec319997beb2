"""Directory operations on whichever file system Spark is configured for."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from macrolake.clock import utc_now


class HadoopFolder:
    """Wrapper for the Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._location = self._hadoop_path(self.path)
        self._system = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._system.exists(self._location):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        ]

    def holds(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def move(self, name: str, target: str) -> None:
        destination = self._hadoop_path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._entry(name), destination):
            raise OSError(f"Could not move {self.path}/{name} to {target}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class StagedOutput:
    """An output directory, ROOT/NAME, that a job can overwrite while reading from it.

    New data is written under ROOT/staging and committed by renaming it into place. The previous
    data is backed up under ROOT/replaced so that a bad load can be rolled back.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = spark
        self._root = HadoopFolder(spark, root)
        self._name = name
        self._whole = f"staging/{name}/whole"
        self._partitions = f"staging/{name}/partitions"
        self.path = f"{self._root.path}/{name}"

    def replace(
        self, write_fn: Callable[[str], None], *, only_partitions: bool = False
    ) -> None:
        """Call `write_fn` with a new staging path, then commit its output.

        With `only_partitions`, overwrite only the partitions that were written.
        """
        self.finish()
        temp_dir = f"staging/{self._name}/{uuid.uuid4().hex}"
        write_fn(f"{self._root.path}/{temp_dir}")
        staged_dir = self._partitions if only_partitions else self._whole
        self._root.move(temp_dir, f"{self._root.path}/{staged_dir}")
        self.finish()

    def is_being_replaced(self) -> bool:
        return self._root.holds(self._whole) or self._root.holds(self._partitions)

    def finish(self) -> None:
        """Commit any fully staged output, from this job or an interrupted one."""
        root = self._root
        backup_path = f"{root.path}/replaced/{self._name}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

        def swap(staged_dir: str, partition_suffix: str = "") -> None:
            if root.holds(self._name + partition_suffix):
                root.move(self._name + partition_suffix, backup_path + partition_suffix)
            root.move(staged_dir + partition_suffix, self.path + partition_suffix)

        if root.holds(self._whole):
            swap(self._whole)
        if root.holds(self._partitions):
            for name in HadoopFolder(
                self._spark, f"{root.path}/{self._partitions}"
            ).names():
                if "=" in name:
                    swap(self._partitions, f"/{name}")
            root.move(self._partitions, f"{backup_path}/_staging")
