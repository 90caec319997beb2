"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from macrolake.sources.folders import HadoopFolder
from macrolake.sources.parquet import COMPRESSION_OPTIONS


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="macrolake-"))
    return sc.getCheckpointDir()


class ScratchDir(HadoopFolder):
    """A unique temporary directory under the checkpoint directory.

    It is deleted at the end of a `with` block, or otherwise when the application exits.
    """

    _encoding = COMPRESSION_OPTIONS

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark,
            f"{get_checkpoint_dir(spark).rstrip('/')}/macrolake-{uuid.uuid4().hex}",
        )
        self.create()
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize `rows` by writing them to Parquet with `options` and reading them back.

        Besides truncating the lineage, this enables column pruning downstream and gives the
        optimizer an accurate size for choosing broadcast joins.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.options(**self._encoding, **options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with `ScratchDir.keep`, retaining the files until the application exits.

    Use this for intermediate results that a returned DataFrame still depends on.
    """
    return ScratchDir(rows.sparkSession).keep(rows)
