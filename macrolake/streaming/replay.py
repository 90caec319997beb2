"""Replay historical data through a streaming query for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrolake.session import CONCURRENT_WRITE_SETTINGS, configured
from macrolake.sources.folders import HadoopFolder
from macrolake.sources.parquet import COMPRESSION_OPTIONS
from macrolake.sources.readers import stream_files
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import TableSpec

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def replay(
    history_df: DataFrame,
    spec: TableSpec,
    start_query: Callable[[DataFrame], StreamingQuery],
    *,
    num_batches: int = 3,
    stateful: bool = False,
) -> None:
    """Replay all rows in batches, running the streaming query to completion after each batch.

    Rows are assigned to batches round-robin to simulate late-arriving data.
    """
    spark = (
        _create_stateful_session(history_df) if stateful else history_df.sparkSession
    )
    with ScratchDir(spark) as scratch:
        staging_dir = HadoopFolder(spark, f"{scratch.path}/waiting")
        batched_df = history_df.withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        with configured(history_df.sparkSession, CONCURRENT_WRITE_SETTINGS):
            batched_df.write.options(**COMPRESSION_OPTIONS).partitionBy(
                "delivery"
            ).parquet(staging_dir.path)

        landing_dir = HadoopFolder(spark, f"{scratch.path}/landing")
        landing_dir.create()
        for batch_index in range(num_batches):
            if staging_dir.holds(f"delivery={batch_index}"):
                staging_dir.move(
                    f"delivery={batch_index}", f"{landing_dir.path}/{batch_index}"
                )
            start_query(stream_files(spark, landing_dir.path, spec)).awaitTermination()


def _create_stateful_session(history_df: DataFrame) -> SparkSession:
    """Create a separate session with at most two shuffle partitions per input partition.

    Spark never coalesces state store partitions and commits each one in every micro-batch.
    """
    configured_partitions = int(
        history_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    num_partitions = min(configured_partitions, 2 * history_df.rdd.getNumPartitions())
    session = history_df.sparkSession.newSession()
    session.conf.set(_SHUFFLE_PARTITIONS_KEY, max(num_partitions, 1))
    return session
