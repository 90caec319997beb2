"""Schemas, keys and column defaults for every table."""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from macrolake.measures import FACT_MEASURES, SCORE_TYPE, VALUE_TYPE

DEFAULT_BATCH_SIZE = 1000

NULL = "NULL"
NOW = "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(current_timestamp()))"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `default` is the SQL expression used when a write omits the column. Without one, it is required.
    """

    name: str
    data_type: str
    default: str | None = None


class DatePartition(NamedTuple):
    """A date partition column and the SQL expression that derives it."""

    name: str
    first_day: str


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema and physical layout.

    Only tables with a `key` support updates. Files are partitioned by a hash of the `bucket_by`
    column or by `period`, and sorted by `cluster_by` to enable data skipping on those columns.
    `audit` columns are stored but read only on request.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    period: DatePartition | None = None
    cluster_by: tuple[str, ...] = ()
    audit: tuple[Field, ...] = ()

    @property
    def stored(self) -> Self:
        """The spec for the stored schema, including audit columns."""
        return replace(self, fields=self.fields + self.audit, audit=())

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast `df` to this schema, filling in defaults and keeping `extra_cols` at the end."""
        input_cols = set(df.columns)
        missing_cols = [
            f.name
            for f in self.fields
            if f.name not in input_cols and f.default is None
        ]
        if missing_cols:
            raise ValueError(
                f"{self.name} requires the columns {', '.join(missing_cols)}"
            )
        cast_exprs = [
            f"CAST({f.name if f.name in input_cols else f.default} AS {f.data_type}) AS {f.name}"
            for f in self.fields
        ]
        return df.selectExpr(*cast_exprs, *extra_cols)


FETCH_RESPONSES = TableSpec(
    "landing",
    "fetch_responses",
    (
        Field("response_id", "bigint"),
        Field("run_id", "string"),
        Field("fetched_ts_utc", "timestamp_ntz"),
        Field("series_id", "string"),
        Field("source_url", "string", NULL),
        Field("http_status_code", "int", NULL),
        Field("response_json", "string", NULL),
    ),
)

METADATA_RESPONSES = replace(FETCH_RESPONSES, name="metadata_responses")

CATALOG = TableSpec(
    "silver",
    "series_catalog",
    (
        Field("series_id", "string"),
        Field("series_name", "string"),
        Field("native_frequency", "string"),
        Field("units", "string", NULL),
        Field("seasonal_adjustment", "string", NULL),
        Field("source_name", "string"),
        Field("economy_id", "bigint"),
        Field("measure", "string", NULL),
    ),
)

PAYLOADS = TableSpec(
    "bronze",
    "bronze_payloads",
    (
        Field("raw_id", "bigint"),
        Field("run_id", "string"),
        Field("ingestion_ts_utc", "timestamp_ntz", NOW),
        Field("series_id", "string"),
        Field("source_url", "string", NULL),
        Field("http_status_code", "int", NULL),
        Field("api_observation_count", "bigint", NULL),
        Field("response_json", "string"),
    ),
    key=("raw_id",),
    period=DatePartition("fetch_date", "to_date(ingestion_ts_utc)"),
    audit=(Field("response_id", "bigint", NULL),),
)

SERIES = TableSpec(
    "silver",
    "silver_series",
    (
        Field("series_id", "string"),
        Field("series_name", "string"),
        Field("native_frequency", "string"),
        Field("units", "string", NULL),
        Field("seasonal_adjustment", "string", NULL),
        Field("source", "string", NULL),
        Field("last_refreshed_ts_utc", "timestamp_ntz", NOW),
    ),
    key=("series_id",),
    bucket_by="series_id",
)

OBSERVATIONS = TableSpec(
    "silver",
    "silver_observations",
    (
        Field("obs_id", "bigint"),
        Field("series_id", "string"),
        Field("observation_date", "date", NULL),
        Field("observation_value", VALUE_TYPE, NULL),
        Field("is_missing", "boolean", "false"),
        Field("native_frequency", "string"),
        Field("run_id", "string"),
        Field("ingestion_ts_utc", "timestamp_ntz", NOW),
        Field("source_raw_id", "bigint", NULL),
    ),
    key=("obs_id",),
    bucket_by="series_id",
    cluster_by=("series_id", "observation_date"),
)

# An observation's data and lineage columns, excluding those generated at load time.
OBSERVATION_CONTENT_COLUMNS = [
    c for c in OBSERVATIONS.columns if c not in ("obs_id", "ingestion_ts_utc")
]

CALENDAR = TableSpec(
    "gold",
    "dim_date",
    (
        Field("date_key", "bigint"),
        Field("calendar_date", "date"),
        Field("year_num", "smallint"),
        Field("quarter_num", "tinyint"),
        Field("month_num", "tinyint"),
        Field("month_name", "string"),
        Field("week_start_date", "date"),
        Field("is_month_end", "boolean"),
    ),
)

FACT = TableSpec(
    "gold",
    "gold_monthly",
    (
        Field("economy_id", "bigint"),
        Field("month_key", "bigint"),
        *(Field(measure.name, measure.data_type, NULL) for measure in FACT_MEASURES),
        Field("stress_index", SCORE_TYPE, NULL),
        Field("load_ts_utc", "timestamp_ntz", NOW),
    ),
    key=("economy_id", "month_key"),
    bucket_by="economy_id",
    cluster_by=("economy_id", "month_key"),
)

RUN_LOG = TableSpec(
    "ops",
    "run_log",
    (
        Field("run_log_id", "bigint"),
        Field("job_name", "string"),
        Field("run_id", "string"),
        Field("series_id", "string", NULL),
        Field("status", "string"),
        Field("message", "string", NULL),
        Field("http_status_code", "int", NULL),
        Field("row_count", "bigint", NULL),
        Field("started_utc_dt", "timestamp_ntz", NOW),
        Field("finished_utc_dt", "timestamp_ntz", NULL),
    ),
)

TRACKER = TableSpec(
    "ops",
    "load_tracker",
    (
        Field("silver_load_tracker_id", "bigint"),
        Field("run_id", "string"),
        Field("job_name", "string"),
        Field("source_layer", "string", "'bronze'"),
        Field("target_layer", "string", "'silver'"),
        Field("status", "string"),
        Field("batch_size", "int", str(DEFAULT_BATCH_SIZE)),
        Field("total_rows_staged", "bigint", NULL),
        Field("total_rows_inserted", "bigint", NULL),
        Field("total_rows_updated", "bigint", NULL),
        Field("error_message", "string", NULL),
        Field("started_utc_dt", "timestamp_ntz", NOW),
        Field("finished_utc_dt", "timestamp_ntz", NULL),
        Field("created_utc_dt", "timestamp_ntz", NOW),
        Field("modified_utc_dt", "timestamp_ntz", NOW),
    ),
    key=("silver_load_tracker_id",),
    period=DatePartition("start_month", "trunc(started_utc_dt, 'month')"),
)

CORE_TABLES = (PAYLOADS, SERIES, OBSERVATIONS, CALENDAR, FACT, RUN_LOG, TRACKER)

# The following tables are created on first write.
FAILED_RESPONSES = TableSpec(
    "ops",
    "failed_responses",
    (*FETCH_RESPONSES.fields, Field("reason", "string"), Field("message", "string")),
    period=DatePartition("fetch_date", "to_date(fetched_ts_utc)"),
)

REJECTED_PAYLOADS = TableSpec(
    "ops",
    "rejected_payloads",
    (
        Field("raw_id", "bigint"),
        Field("run_id", "string"),
        Field("series_id", "string"),
        Field("reason", "string"),
        Field("error_message", "string"),
    ),
    key=("raw_id",),
    bucket_by="raw_id",
)

QUARANTINED_OBSERVATIONS = TableSpec(
    "ops",
    "quarantined_observations",
    (
        *OBSERVATIONS.fields,
        Field("reason", "string"),
        Field("quarantined_ts_utc", "timestamp_ntz"),
    ),
    key=("obs_id",),
    bucket_by="series_id",
)

SIGN_OFFS = TableSpec(
    "ops",
    "sign_offs",
    (
        Field("check_name", "string"),
        Field("stage", "string"),
        Field("failures_before", "bigint"),
        Field("failures_after", "bigint", NULL),
        Field("passed", "boolean", NULL),
        Field("refresh_ts_utc", "timestamp_ntz"),
    ),
)

ID_HIGH_WATER_MARKS = TableSpec(
    "ops", "id_marks", (Field("table_name", "string"), Field("highest_id", "bigint"))
)
