"""Load saved response bodies into the landing zone."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.functions.dates import to_utc_timestamp_ntz
from macrolake.sources.folders import HadoopFolder
from macrolake.sources.specs import FETCH_RESPONSES


def land_saved_bodies(spark: SparkSession, source_dir: str, landing_dir: str) -> str:
    """Write saved response bodies as a new run under `landing_dir` and return the run's path.

    The new response IDs are greater than those of all previously landed runs.
    """
    run_id, max_response_id = str(uuid.uuid4()), None
    if HadoopFolder(spark, landing_dir).names():
        landed_df = spark.read.schema(FETCH_RESPONSES.ddl).parquet(
            landing_dir, recursiveFileLookup=True
        )
        max_response_id = landed_df.agg(F.max("response_id")).first()[0]
    path = f"{landing_dir}/{run_id}"
    read_saved_bodies(
        spark, source_dir, run_id, (max_response_id or 0) + 1
    ).write.parquet(path)
    return path


def read_saved_bodies(
    spark: SparkSession, source_dir: str, run_id: str, first_response_id: int = 1
) -> DataFrame:
    """Read one run's responses from a directory of SERIES.json files, as saved by `curl -o`.

    Each file is treated as an HTTP 200 response fetched at its modification time.
    """
    # Use a glob: given the directory itself, Spark would run partition discovery on subdirectories.
    has_json_files = any(
        file_name.endswith(".json")
        for file_name in HadoopFolder(spark, source_dir).names()
    )
    path = f"{source_dir}/*.json" if has_json_files else source_dir
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    # The file name is encoded as a URL path, where "+" is literal, so escape it before decoding.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return FETCH_RESPONSES.conform(
        files_df.select(
            (F.monotonically_increasing_id() + first_response_id).alias("response_id"),
            F.lit(run_id.lower()).alias("run_id"),
            to_utc_timestamp_ntz(F.col("_metadata.file_modification_time")).alias(
                "fetched_ts_utc"
            ),
            F.regexp_replace(file_name, r"\.json$", "").alias("series_id"),
            F.lit(200).alias("http_status_code"),
            F.col("value").alias("response_json"),
        )
    )
