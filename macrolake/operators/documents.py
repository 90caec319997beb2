"""Strict parsing of JSON response bodies."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBSERVATIONS_BODY_SCHEMA = "observations: array<struct<date: string, value: string>>"

# "seriess" is the source's spelling.
METADATA_BODY_SCHEMA = (
    "seriess: array<struct<title: string, units: string, frequency: string,"
    " frequency_short: string, seasonal_adjustment: string, seasonal_adjustment_short: string>>"
)

# The wrapper keys are random so that a response body cannot collide with or spoof them.
_PARTS, _END_MARK = (f"{name}_{secrets.token_hex(8)}" for name in ("parts", "end"))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_response_json(df: DataFrame, body_schema: str) -> DataFrame:
    """Parse `response_json` into `document`, which is null unless the body is one JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect that, the body
    is wrapped in an array, followed by a sentinel that is reached only if nothing trails the body.
    """
    prefix = F.lit(f'{{"{_PARTS}":[')
    suffix = F.lit(f',{{"{_END_MARK}":true}}]}}')
    wrapped = F.concat(prefix, "response_json", suffix)
    schema = (
        f"{_PARTS} array<struct<{body_schema}, {_END_MARK}: boolean>>, malformed string"
    )
    # A generator blocks predicate pushdown, so downstream filters cannot re-parse the JSON.
    unpacked = F.inline(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    parsed = df.select("*", unpacked.alias("parts", "malformed"))
    is_valid = F.expr(
        f"malformed IS NULL AND size(parts) = 2 AND get(parts, 1).{_END_MARK}"
    )
    return parsed.withColumn("document", F.when(is_valid, F.get("parts", 0))).drop(
        "parts", "malformed"
    )
