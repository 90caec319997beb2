"""Test that the single-pass merge is equivalent to applying each run sequentially."""

from collections import Counter
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from macrolake.operators import merge, staging
from macrolake.sources.specs import CATALOG, OBSERVATIONS, PAYLOADS
from tests.support import (
    make_response_body,
    create_df,
    sort_rows,
    collect_sorted_tuples,
)

DAYS = [date(2024, 1, day) for day in (1, 2, 3)]
CONTENT_COLUMNS = (
    "source_raw_id",
    "observation_value",
    "is_missing",
    "native_frequency",
    "run_id",
)


def make_content_values(raw_id, run_id, text):
    return raw_id, Decimal(text) if text.isdigit() else None, text == ".", "U", run_id


def generate_merge_case(rng, run_ids):
    """Generate payloads and existing rows for many small series, including duplicate keys."""
    payloads, existing = [], []
    for i in range(150):
        series_id, raw_ids = f"s{i}", range(i * 10, i * 10 + 4)
        run_by_raw_id = {raw_id: rng.choice(run_ids) for raw_id in [None, *raw_ids]}
        for raw_id in rng.sample(raw_ids, rng.randrange(5)):
            points = [
                (rng.choice(DAYS), rng.choice("11.x")) for _ in range(rng.randrange(5))
            ]
            payloads.append((raw_id, run_by_raw_id[raw_id], series_id, points))
        for raw_id in rng.choices(list(run_by_raw_id), k=rng.randrange(8)):
            existing.append(
                (
                    series_id,
                    rng.choice(DAYS),
                    *make_content_values(
                        raw_id, run_by_raw_id[raw_id], rng.choice("11.x")
                    ),
                )
            )
    return sorted(payloads), dict(enumerate(existing, 1))


def merge_sequentially(payloads, existing, force):
    versions = {
        (run_id, series_id, day): (
            series_id,
            day,
            *make_content_values(raw_id, run_id, text),
        )
        for raw_id, run_id, series_id, points in payloads
        for day, text in points
    }
    target = dict(existing)
    inserted = Counter()
    updated = Counter()
    for version in sorted(versions.values(), key=lambda version: version[2]):
        matched_ids = [
            obs_id for obs_id, row in target.items() if row[:2] == version[:2]
        ]
        if not matched_ids:
            target[len(target) + 1] = version
            inserted[version[-1]] += 1
        eligible_ids = [
            i for i in matched_ids if force or (target[i][2] or 0) <= version[2]
        ]
        ids_to_update = [i for i in eligible_ids if target[i] != version]
        target.update(dict.fromkeys(ids_to_update, version))
        updated[version[-1]] += bool(ids_to_update)
    changes = [
        (i if i in existing else None, *row)
        for i, row in target.items()
        if row != existing.get(i)
    ]
    return sort_rows(changes), inserted, updated


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    draw=st.randoms(use_true_random=True),
    force=st.booleans(),
    any_crowded=st.booleans(),
)
def test_merge_matches_sequential_upserts(spark, draw, force, any_crowded):
    run_ids = ["a"] if force else ["a", "b", "c"]
    payloads, existing = generate_merge_case(draw, run_ids)
    bronze = [
        {
            "raw_id": raw_id,
            "run_id": run_id,
            "series_id": series_id,
            "response_json": make_response_body(
                *((day.isoformat(), text) for day, text in points)
            ),
        }
        for raw_id, run_id, series_id, points in payloads
    ]
    silver = [
        dict(zip((*staging.OBSERVATION_KEY, *CONTENT_COLUMNS), row))
        for row in existing.values()
    ]
    parsed_df = staging.parse_payloads(create_df(spark, PAYLOADS, bronze))
    staged_df = staging.flatten(
        staging.with_frequency(parsed_df, create_df(spark, CATALOG, []))
    )
    skewed_series_df = (
        spark.range(75).selectExpr("concat('s', id) AS series_id")
        if any_crowded
        else None
    )
    decisions_df = merge.compute_merge_decisions(
        create_df(spark, OBSERVATIONS, silver), staged_df, skewed_series_df, force
    )

    expected, inserted, updated = merge_sequentially(payloads, existing, force)
    changes_df = decisions_df.filter(merge.IS_CHANGE)
    assert (
        collect_sorted_tuples(
            changes_df, "obs_id", *staging.OBSERVATION_KEY, *CONTENT_COLUMNS
        )
        == expected
    )
    outcomes_df = merge.compute_run_outcomes(parsed_df, decisions_df)
    assert collect_sorted_tuples(
        outcomes_df, "run_id", "total_rows_inserted", "total_rows_updated"
    ) == [(run_id, inserted[run_id], updated[run_id]) for run_id in run_ids]
