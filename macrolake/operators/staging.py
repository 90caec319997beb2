"""Transform raw payloads into typed observation rows.

Each payload is parsed and validated as a single row, so validation needs no shuffle. Lookups
are also joined at the payload grain, and the observation arrays are exploded last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.functions.dates import all_strict_dates, strict_date
from macrolake.functions.decimals import is_missing, read_value
from macrolake.functions.text import error_text
from macrolake.operators.documents import OBSERVATIONS_BODY_SCHEMA, parse_response_json
from macrolake.operators.ordering import (
    latest_per_group,
    assign_range_blocks,
    with_running_total,
)
from macrolake.operators.skew import broadcast_if_small, join_aggregate
from macrolake.sources.catalog import UNKNOWN_FREQUENCY
from macrolake.sources.ranges import repartition_by_range
from macrolake.sources.scratch import ScratchDir, materialize

OBSERVATION_KEY = ["series_id", "observation_date"]

_PAYLOAD_DETAIL_COLUMNS = ("reason", "bad_dates", "dates", "values", "staged_rows")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into one row with the parallel arrays `dates` and `values`.

    A payload is invalid if its body is not a JSON object or contains an invalid date. Invalid
    payloads have a `reason`, any offending `bad_dates`, and no elements. `staged_rows` counts the
    elements with a non-null date, and `raw_id` is renamed to `source_raw_id`.
    """
    date_strings = F.col("document.observations.date")
    reason = F.col("reason")
    bad_dates = F.filter(
        date_strings, lambda text: text.isNotNull() & strict_date(text).isNull()
    )
    validated = (
        parse_response_json(payloads, OBSERVATIONS_BODY_SCHEMA)
        .withColumn("dates", date_strings.try_cast("array<date>"))
        .withColumn(
            "bad_dates",
            F.when(~all_strict_dates(date_strings, F.col("dates")), bad_dates),
        )
        .withColumn(
            "reason",
            F.when(F.col("document").isNull(), "bad_json").when(
                F.array_size("bad_dates") > 0, "bad_date"
            ),
        )
    )
    is_valid = reason.isNull()
    return validated.select(
        F.col("raw_id").alias("source_raw_id"),
        "run_id",
        "series_id",
        F.col("ingestion_ts_utc").alias("fetched_ts_utc"),
        "reason",
        "bad_dates",
        F.when(is_valid, F.col("dates")).alias("dates"),
        F.when(is_valid, F.col("document.observations.value")).alias("values"),
    ).withColumn("staged_rows", F.zeroifnull(F.array_size(F.array_compact("dates"))))


def payload_error_message() -> Column:
    """Build a parsed payload's error message for the tracker and quarantine, or null if valid."""
    explanation = F.when(
        F.col("reason") == "bad_json", "is not a well-formed JSON object"
    ).when(
        F.col("reason") == "bad_date",
        F.concat(F.lit("has the bad date "), F.get("bad_dates", 0)),
    )
    prefix = F.format_string("Payload %d of series %s ", "source_raw_id", "series_id")
    return error_text(F.concat(prefix, explanation))


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return the invalid payloads in the quarantine table's schema."""
    return parsed.filter("reason IS NOT NULL").select(
        F.col("source_raw_id").alias("raw_id"),
        "run_id",
        "series_id",
        "reason",
        payload_error_message().alias("error_message"),
    )


def bad_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that would fail a load, with the payload count of each blocked run."""
    invalid_payloads = (
        parse_payloads(payloads)
        .filter("reason IS NOT NULL")
        .select(
            F.col("source_raw_id").alias("raw_id"),
            "run_id",
            "series_id",
            "reason",
            F.zeroifnull(F.array_size("bad_dates")).cast("bigint").alias("bad_dates"),
            F.get("bad_dates", 0).alias("first_bad_date"),
        )
    )
    run_sizes = payloads.groupBy("run_id").agg(F.count("*").alias("run_payloads"))
    return join_aggregate(invalid_payloads, run_sizes, ["run_id"])


def compute_run_statuses(parsed: DataFrame) -> DataFrame:
    """Return each run's status: SUCCESS with a staged row count, or FAILED with its first error."""
    first_error = F.min_by(
        payload_error_message(), F.expr("IF(reason IS NULL, NULL, source_raw_id)")
    )
    is_valid = F.col("error_message").isNull()
    return (
        parsed.groupBy(F.lower("run_id").alias("run_id"))
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            first_error.alias("error_message"),
        )
        .select(
            "run_id",
            F.when(is_valid, "SUCCESS").otherwise("FAILED").alias("status"),
            F.when(is_valid, F.col("staged_rows")).alias("total_rows_staged"),
            "error_message",
        )
    )


def filter_valid_runs(
    parsed: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Keep payloads from runs with no invalid payloads, matching run ids case-insensitively.

    With `scratch`, the failed run ids are materialized eagerly. If they are small enough to
    broadcast, the payloads are never shuffled, no matter how often the result is read.
    """
    keyed = parsed.withColumn("run", F.lower("run_id"))
    failed_runs = keyed.filter("reason IS NOT NULL").select("run").distinct()
    if scratch is not None:
        failed_runs = broadcast_if_small(
            scratch.keep(failed_runs), F.octet_length("run") + 32
        )
    return join_aggregate(keyed, failed_runs, ["run"], "left_anti").drop("run")


def with_frequency(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `native_frequency` from the catalog, defaulting to `UNKNOWN_FREQUENCY`."""
    frequencies = catalog.select("series_id", "native_frequency")
    return df.join(frequencies, "series_id", "left").fillna(
        {"native_frequency": UNKNOWN_FREQUENCY}
    )


def flatten(parsed: DataFrame) -> DataFrame:
    """Explode to one typed row per dated element, with its original index as `element_pos`."""
    exploded = F.posexplode(F.arrays_zip("dates", "values")).alias(
        "element_pos", "element"
    )
    return _cast_elements(parsed.select("*", exploded))


def flatten_for_merge(parsed: DataFrame) -> DataFrame:
    """Apply `flatten`, setting `element_pos` to 0 for payloads without duplicate dates.

    These payloads need no tiebreaker, and a constant column compresses well in a shuffle.
    """
    # Explode so the check runs once per payload; a plain column would be re-evaluated per element.
    flattened = flatten(
        parsed.withColumn(
            "has_repeats", F.explode_outer(F.array(_has_duplicate_dates()))
        )
    )
    position = F.when(F.col("has_repeats"), F.col("element_pos")).otherwise(0)
    return flattened.withColumn("element_pos", position).drop("has_repeats")


def flatten_last_per_date(parsed: DataFrame) -> DataFrame:
    """Explode to one typed row per payload and date, keeping the last of any duplicates."""
    last_per_date = F.filter(
        "by_date",
        lambda element, i: ~element["dates"].eqNullSafe(
            F.get("by_date", i + 1)["dates"]
        ),
    )
    return _cast_elements(
        parsed.withColumn(
            "by_date", F.when(_has_duplicate_dates(), F.sort_array(_indexed_elements()))
        )
        .withColumn("elements", F.coalesce(last_per_date, _indexed_elements()))
        # With a plain `explode`, Spark would recompute the array to filter out empty ones.
        .withColumn("element", F.explode_outer("elements"))
        .drop("by_date", "elements")
    )


def get_latest_versions(staged: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest payload's last element for each series and date, regardless of value."""
    return latest_per_group(
        staged, [*OBSERVATION_KEY, *extra_keys], "source_raw_id", "element_pos"
    )


def get_current_observations(parsed: DataFrame) -> DataFrame:
    """Return the latest version of each series and date.

    `payload_count` is the number of payloads that contain the observation.
    """
    version = F.struct("source_raw_id", "observation_value", "is_missing", "run_id")
    latest = F.max_by(version, "source_raw_id")
    return (
        repartition_by_range(flatten_last_per_date(parsed), *OBSERVATION_KEY)
        .groupBy(OBSERVATION_KEY)
        .agg(latest.alias("latest"), F.count("*").alias("payload_count"))
        .select(*OBSERVATION_KEY, "latest.*", "payload_count")
    )


def rebuild_observations(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply `get_current_observations` to the valid runs and add each series' frequency.

    The catalog is joined last, once even frequently fetched series are reduced to one row per date.
    """
    return with_frequency(get_current_observations(filter_valid_runs(parsed)), catalog)


def number_staged_observations(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign each staged row a `row_num` within its run, ordered by payload, date and position.

    The running total covers only per-payload row counts. `row_num` is the payload's offset plus the
    row's position within it, so elements are shuffled at most once, on the unique payload id.
    """
    parsed = materialize(parse_payloads(payloads))
    payload_sizes = assign_range_blocks(
        parsed.select("run_id", "source_raw_id", "series_id", "staged_rows"),
        F.col("source_raw_id"),
    )
    end_offsets = with_running_total(
        payload_sizes,
        "last_row_num",
        F.col("staged_rows"),
        ["run_id"],
        ["source_raw_id"],
    )
    payload_metadata = with_frequency(end_offsets, catalog).select(
        "source_raw_id", "last_row_num", "native_frequency"
    )
    # Null dates sort first, so counting back from the payload's last row number skips them.
    exploded = (
        parsed.join(materialize(payload_metadata), "source_raw_id")
        .withColumn("first_row_num", F.col("last_row_num") - F.array_size("dates") + 1)
        .select(
            "*",
            F.posexplode(F.sort_array(_indexed_elements())).alias("place", "element"),
        )
        .withColumn("element_pos", F.col("element.positions"))
    )
    return _cast_elements(exploded).select(
        "source_raw_id",
        "element_pos",
        "run_id",
        (F.col("first_row_num") + F.col("place")).alias("row_num"),
        "series_id",
        "observation_date",
        "observation_value",
        "is_missing",
        "native_frequency",
    )


def _has_duplicate_dates() -> Column:
    return F.array_size(F.array_distinct("dates")) < F.array_size("dates")


def _indexed_elements() -> Column:
    positions = F.sequence(F.lit(0), F.array_size("dates") - 1).alias("positions")
    return F.arrays_zip("dates", positions, "values")


def _cast_elements(exploded: DataFrame) -> DataFrame:
    raw_value = F.col("element.values")
    return (
        exploded.filter("element.dates IS NOT NULL")
        .withColumns(
            {
                "observation_date": F.col("element.dates"),
                "observation_value": read_value(raw_value),
                "is_missing": is_missing(raw_value),
            }
        )
        .drop("element", *_PAYLOAD_DETAIL_COLUMNS)
    )
