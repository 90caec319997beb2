"""Data quality checks that run after each stage of a refresh."""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.quality.constraints import constraint_violations
from macrolake.quality.fact import gold_validation_report
from macrolake.quality.observations import UNFLAGGED_NULL
from macrolake.sources.specs import CALENDAR, FACT, OBSERVATIONS, TableSpec

# Stages in execution order, each mapped to the constraints checked after it runs.
STAGE_RULES = {
    "bronze": ("url_length",),
    "silver": (
        "observation_key",
        "observation_date",
        "observation_series",
        "observation_payload",
        "tracker_status",
        "tracker_key",
        "series_name_length",
    ),
    "gold": ("fact_calendar", "message_length"),
}

_FACT_CHECKS = ("spread_mismatches", "unreconciled_cells")


def run_stage_checks(
    read: Callable[[TableSpec], DataFrame], catalog: DataFrame, stage: str
) -> DataFrame:
    """Run a stage's checks and return each `check_name` with its `failures` (rows or cells)."""
    read = cache(read)
    checks = [
        constraint_violations(read, STAGE_RULES[stage]).select(
            "rule_name", "violations"
        )
    ]
    if stage == "silver":
        unflagged_null_count = F.count_if(F.expr(UNFLAGGED_NULL))
        checks.append(
            read(OBSERVATIONS).agg(F.lit("unflagged_nulls"), unflagged_null_count)
        )
    if stage == "gold":
        report_df = gold_validation_report(
            read(FACT), read(CALENDAR), read(OBSERVATIONS), catalog
        )
        totals_df = report_df.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _FACT_CHECKS)
        )
        checks.append(
            totals_df.unpivot([], list(_FACT_CHECKS), "check_name", "failures")
        )
    return reduce(DataFrame.union, checks).toDF("check_name", "failures")
