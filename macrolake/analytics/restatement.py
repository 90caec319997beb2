"""Attribution of stress index restatements to changes in a month's data or in its baseline."""

from pyspark.sql import DataFrame

from macrolake.measures import STRESS_SIGNS
from macrolake.operators.scoring import (
    composite_index,
    with_stress_index,
    with_z_scores,
)

_MONTH_KEYS = ["economy_id", "month_key"]
# Needs a wide type: a z-score is unbounded when the value is not part of the baseline sample.
_HELD_INDEX_TYPE = "decimal(22,4)"


def stress_restatement(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare the old and new stress index for every month in either snapshot of the measures.

    `held_index` scores the new measures against the old baseline. `data_effect` is the change from
    the old index to `held_index`, and `baseline_effect` is the remaining change to the new index.
    """
    rename_map = {component: f"new_{component}" for component in STRESS_SIGNS}
    new_scored_df = with_stress_index(
        new_df.select(*_MONTH_KEYS, *STRESS_SIGNS)
    ).withColumnsRenamed(rename_map)
    joined_df = old_df.select(*_MONTH_KEYS, *STRESS_SIGNS).join(
        new_scored_df, _MONTH_KEYS, "full"
    )
    held_signs = {
        rename_map[component]: sign for component, sign in STRESS_SIGNS.items()
    }
    inputs_changed_sql = " OR ".join(
        f"{old_col} IS DISTINCT FROM {new_col}"
        for old_col, new_col in rename_map.items()
    )
    return (
        with_z_scores(joined_df, alike=rename_map)
        .withColumns(
            {
                "old_index": composite_index(),
                "held_index": composite_index(held_signs, _HELD_INDEX_TYPE),
            }
        )
        .selectExpr(
            *_MONTH_KEYS,
            "old_index",
            "held_index",
            "stress_index AS new_index",
            "held_index - old_index AS data_effect",
            "stress_index - held_index AS baseline_effect",
            f"{inputs_changed_sql} AS inputs_changed",
            "(old_index * stress_index < 0) IS TRUE AS crossed_normal",
        )
    )
