"""SparkSession setup for the CLI, and config overrides for individual steps."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance and scalability, not results.
DEFAULT_SPARK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Payloads compress more than 10x, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Payload bodies can be several MB, so the default batch of 4,096 rows may not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Micro-batches repeat the same plans, which exceed the default cache of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every key seen, so store it in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the call site of every column expression quadruples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# With concurrent writers, a task only sorts by partition if it writes more partitions than this.
CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def build_session(
    app_name: str = "macrolake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned session. Master, memory and shuffle partitions come from cluster config."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        **DEFAULT_SPARK_SETTINGS,
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings. Other threads see them too, so they must not affect results."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        # Skip unchanged values: another thread may have set them and will restore them itself.
        for name, value in previous_settings.items() - settings.items():
            spark.conf.set(name, value)
