"""Lineage and reconciliation checks of silver and the catalog against their upstream sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.operators.profiling import series_metadata
from macrolake.operators.runs import SILVER_JOB
from macrolake.operators.staging import flatten_last_per_date, parse_payloads

# Maps each catalog column to its name in the source metadata.
_CATALOG_TO_METADATA_COLUMNS = {
    "series_name": "metric_name",
    "native_frequency": "native_frequency",
    "units": "units",
    "seasonal_adjustment": "seasonal_adjustment",
}


def lineage_coverage(observations: DataFrame) -> DataFrame:
    """Count rows without lineage and find the latest referenced payload id for each series."""
    return observations.groupBy("series_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("source_raw_id")).alias("rows_without_lineage"),
        F.max("source_raw_id").alias("max_source_raw_id"),
    )


def lineage_audit(observations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Trace each observation to its source payload and count rows by series and `verdict`."""
    return (
        trace_observations(observations, payloads)
        .groupBy("series_id", "verdict")
        .agg(F.count("*").alias("row_count"), F.min("obs_id").alias("first_obs_id"))
    )


def trace_observations(observations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each observation's lineage `verdict` and `raw_content` (payload value and missing flag).

    Rows without lineage bypass the joins to avoid skew on the null join key. Only payloads
    referenced by an observation are parsed.
    """
    with_lineage = observations.filter("source_raw_id IS NOT NULL")
    referenced_ids = with_lineage.select(
        F.col("source_raw_id").alias("raw_id")
    ).distinct()
    origin = F.struct("series_id", "run_id")
    content = F.struct("observation_value", "is_missing")
    payload_origins = payloads.select(
        F.col("raw_id").alias("source_raw_id"), origin.alias("raw_origin")
    )
    raw_observations = flatten_last_per_date(
        parse_payloads(payloads.join(referenced_ids, "raw_id", "left_semi"))
    ).select("source_raw_id", "observation_date", content.alias("raw_content"))
    verdict = (
        F.when(F.isnull("is_foreign"), "no_payload")
        .when(F.col("is_foreign"), "wrong_payload")
        .when(F.isnull("raw_content"), "not_in_payload")
        .when(F.col("raw_content") != content, "differs")
        .otherwise("ok")
    )
    traced = (
        with_lineage.join(payload_origins, "source_raw_id", "left")
        .withColumn("is_foreign", F.col("raw_origin") != origin)
        # Prevent a broadcast join: compressed payload size is a poor estimate of the exploded size.
        .join(
            raw_observations.hint("merge"),
            ["source_raw_id", "observation_date"],
            "left",
        )
        .select("series_id", verdict.alias("verdict"), "obs_id", "raw_content")
    )
    untraced = observations.filter("source_raw_id IS NULL").select(
        "series_id", F.lit("no_lineage").alias("verdict"), "obs_id"
    )
    return traced.unionByName(untraced, allowMissingColumns=True)


def reconcile_load_counts(
    tracker: DataFrame, observations: DataFrame, job_name: str = SILVER_JOB
) -> DataFrame:
    """Compare the rows staged by each run's last successful load with its current silver row count."""
    run_id = F.lower("run_id").alias("run_id")
    tracked_counts = (
        tracker.filter((F.col("job_name") == job_name) & (F.col("status") == "SUCCESS"))
        .groupBy(run_id)
        .agg(
            F.max_by("total_rows_staged", "silver_load_tracker_id").alias(
                "total_rows_staged"
            )
        )
        .withColumn("is_tracked", F.lit(True))
    )
    silver_counts = observations.groupBy(run_id).agg(
        F.count("*").alias("silver_rows"),
        F.count_distinct("series_id").alias("series_count"),
    )
    staged_rows = F.col("total_rows_staged")
    silver_rows = F.col("silver_rows")
    verdict = (
        F.when(F.isnull("is_tracked"), "untracked")
        .when(staged_rows.isNull(), "no_count")
        .when(silver_rows == staged_rows, "match")
        .when(silver_rows == 0, "superseded")
        .when(silver_rows < staged_rows, "fewer")
        .otherwise("more")
    )
    return (
        tracked_counts.join(silver_counts, "run_id", "full")
        .fillna(0, ["silver_rows", "series_count"])
        .withColumn("verdict", verdict)
        .drop("is_tracked")
    )


def detect_catalog_drift(
    metadata_responses: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return catalog attributes that differ from source metadata after trimming and lowercasing."""
    comparisons = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(f"listed.{attribute}").alias("catalog_value"),
            F.col(f"described.{metadata_column}").alias("source_value"),
        )
        for attribute, metadata_column in _CATALOG_TO_METADATA_COLUMNS.items()
    ]
    return (
        catalog.alias("listed")
        .join(series_metadata(metadata_responses).alias("described"), "series_id")
        .select("series_id", F.inline(F.array(*comparisons)))
        .filter(_normalize_text("catalog_value") != _normalize_text("source_value"))
    )


def _normalize_text(column: str) -> Column:
    return F.lower(F.trim(F.coalesce(column, F.lit(""))))
