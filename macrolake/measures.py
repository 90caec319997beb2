"""Monthly fact table measures: aggregation rules, data types and stress index signs."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Measure:
    """A fact column that aggregates the series mapped to its name in the catalog."""

    name: str
    rule: Literal["mean", "max"]
    data_type: str


@dataclass(frozen=True)
class Spread:
    """A fact column computed as the difference between two measures before rounding."""

    name: str
    long: str
    short: str
    data_type: str


YIELD_SPREAD = Spread(
    "t10y2y_avg", long="dgs10_avg", short="dgs2_avg", data_type="decimal(18,6)"
)

# In the column order of the fact table.
FACT_MEASURES = (
    Measure("dgs10_avg", "mean", "decimal(18,6)"),
    Measure("dgs2_avg", "mean", "decimal(18,6)"),
    YIELD_SPREAD,
    Measure("dff_avg", "mean", "decimal(18,6)"),
    Measure("sofr_avg", "mean", "decimal(18,6)"),
    Measure("cc_balance_avg", "mean", "decimal(18,2)"),
    Measure("consumer_credit_total", "max", "decimal(18,2)"),
    Measure("unemployment_rate", "max", "decimal(10,4)"),
    Measure("cc_delinquency_rate", "max", "decimal(10,4)"),
)

OBSERVED_MEASURES = tuple(m.name for m in FACT_MEASURES if isinstance(m, Measure))

# +1 where a high value means stress; the yield curve signals stress by flattening.
STRESS_SIGNS = {
    "unemployment_rate": 1,
    "cc_delinquency_rate": 1,
    "dff_avg": 1,
    "t10y2y_avg": -1,
}

VALUE_TYPE = "decimal(18,6)"
SCORE_TYPE = "decimal(10,4)"
