"""Test the monthly fact table's views and quality checks against hand-calculated results."""

from datetime import date, datetime

from macrolake.sources.specs import CALENDAR, CATALOG, FACT, OBSERVATIONS
from tests.support import make_daily_rows, month_key


def make_monthly_fact_rows(economy_id=1, **measures: dict) -> list[dict]:
    """Build fact rows from a {month: value} mapping per measure. Month 1 is January 2024."""
    months = sorted({month for values in measures.values() for month in values})
    return [
        {"economy_id": economy_id, "month_key": month_key(2024, month)}
        | {name: values[month] for name, values in measures.items() if month in values}
        for month in months
    ]


def test_stress_index_time_series_views(example):
    check = example(
        {
            FACT: make_monthly_fact_rows(
                stress_index={1: 2, 2: 2, 3: 0, 4: 1, 6: 3, 7: None, 14: 1}
            )
        }
    )
    check("kpi_cards", "1 stress_index 20250228 1 20240630 3 -2")
    check(
        "kpi_sparklines", "11 0; 10 1; 8 3; 0 1", "months_before_latest", "metric_value"
    )
    check(
        "stress_trend",
        """1 20240131 2 above _ _; 1 20240229 2 above 0 flat; 1 20240331 0 normal -2 easing;
        1 20240430 1 above 1 rising; 1 20240630 3 above _ _; 1 20250228 1 above _ _""",
    )
    check(
        "stress_episodes",
        """1 20240131 20240229 2 2 20240131 False; 1 20240430 20240430 1 1 20240430 False;
        1 20240630 20240630 1 3 20240630 False; 1 20250228 20250228 1 1 20250228 True""",
    )
    check("stress_distribution", "1 7 6 0 3 1.5")


def test_ranking_breaks_ties_by_economy_id_and_counts_rows_outside_top_ten(example):
    fact = [
        row
        for e in range(1, 13)
        for row in make_monthly_fact_rows(e, stress_index={1: int(e == 12)})
    ]
    tied_rows = "; ".join(f"20240131 {e + 1} {e} 0 12 1" for e in range(1, 10))
    example({FACT: fact})("stress_ranking", f"20240131 1 12 1 12 1; {tied_rows}")


def test_yoy_changes_require_same_month_of_prior_year(example):
    fact = make_monthly_fact_rows(
        dff_avg={1: 4, 13: 5, 14: 6},
        sofr_avg={13: 5.5},
        t10y2y_avg={1: 0, 13: -1},
        consumer_credit_total={1: 2e6, 13: 2.5e6, 37: 5e6},
        cc_balance_avg={1: 0, 13: 0, 14: 7},
    )
    check = example({FACT: fact})
    check(
        "rate_pressure",
        "1 20240131 4 _ 0 _ _ False; 1 20250131 5 5.5 -1 0.5 1 True; 1 20250228 6 _ _ _ _ _",
    )
    growth_columns = "month_key", "credit_trillions", "credit_yoy_pct", "card_yoy_pct"
    expected = "20240131 2 _ _; 20250131 2.5 25 _; 20250228 _ _ _; 20270131 5 _ _"
    check("credit_vs_labor", expected, *growth_columns)
    check(
        "rebased_comparison",
        """dff_avg 20250131 100; dff_avg 20250228 120;
        cc_balance_avg 20250131 _; cc_balance_avg 20250228 _;
        consumer_credit_total 20250131 100; consumer_credit_total 20270131 200""",
        *("metric", "month_key", "rebased"),
    )


def test_point_in_time_scores_have_no_lookahead_bias(example):
    # The third month is standardized against 1, 3 and 5: mean 3, standard deviation 2.
    fact = make_monthly_fact_rows(t10y2y_avg={1: 1, 2: 3, 3: 5}, stress_index={3: 0.5})
    expected = "1 20240131 0 _ _; 1 20240229 1 -0.7071 _; 1 20240331 1 -1 1.5"
    example({FACT: fact})("stress_point_in_time", expected)


def test_delinquency_is_forward_filled_up_to_two_calendar_months(example):
    # The filled values 2, 2, 4 and 4 have mean 3 and standard deviation 2 / sqrt(3).
    fact = make_monthly_fact_rows(
        cc_delinquency_rate={1: 2, 3: None, 4: None, 5: 4, 6: None}
    )
    example({FACT: fact})(
        "stress_forward_filled",
        """1 20240131 2 False -0.866; 1 20240331 2 True -0.866; 1 20240430 _ False _;
        1 20240531 4 False 0.866; 1 20240630 4 True 0.866""",
    )


def test_lead_lag_correlates_at_each_lead_and_requires_eight_pairs(example):
    fact = make_monthly_fact_rows(
        dff_avg={month: month % 2 for month in range(1, 10)},
        cc_delinquency_rate={month: month % 2 for month in range(3, 11)},
    )
    example({FACT: fact})("indicator_lead_lag", "1 dff_avg 1 8 -1; 1 dff_avg 2 8 1")


def test_quality_checks_detect_injected_errors(example):
    fact = make_monthly_fact_rows(
        dgs10_avg={1: 4, 2: 4},
        dgs2_avg={1: 3, 2: 3},
        t10y2y_avg={1: 1.000001, 2: 1.000002},
        cc_delinquency_rate={1: 2, 3: 2},
        load_ts_utc={
            1: datetime(2024, 4, 1),
            2: datetime(2024, 5, 1),
            3: datetime(2024, 5, 1),
        },
    )
    measures = {
        "long": "dgs10_avg",
        "late": "dff_avg",
        "holed": "sofr_avg",
        "none": "dgs2_avg",
    }
    check = example(
        {
            FACT: fact,
            CALENDAR: [
                {"date_key": month_key(2024, m), "month_num": m} for m in (1, 3)
            ],
            CATALOG: [
                dict(series_id=s, measure=m, economy_id=1) for s, m in measures.items()
            ],
            OBSERVATIONS: make_daily_rows("long", [3, 5, 6, 4, None], date(2024, 1, 30))
            + make_daily_rows("late", [1], date(2024, 1, 31))
            + make_daily_rows("holed", [1], date(2024, 3, 1)),
        }
    )
    check(
        "reconcile_spread",
        "20240131 True; 20240229 False",
        "month_key",
        "within_tolerance",
    )
    check(
        "quarterly_placement_check", "1 True; 3 False", "month_num", "off_quarter_end"
    )
    check("publication_lag", "1 20240131 1 0 0 1; 1 20240229 1 0 0 0")
    check("orphan_month_keys", "20240229", "month_key")
    recency_columns = "load_rank", "months_in_load", "months_back"
    check("recently_changed_months", "2 1 3; 1 2 3; 1 2 2", *recency_columns)
    check(
        "reconcile_measures",
        """20240131 dgs10_avg 0 match; 20240229 dgs10_avg 1 differs;
        20240131 dff_avg _ silver_only; 20240331 sofr_avg _ silver_only;
        20240131 dgs2_avg _ gold_only; 20240229 dgs2_avg _ gold_only;
        20240131 cc_delinquency_rate _ gold_only; 20240331 cc_delinquency_rate _ gold_only""",
        *("month_key", "measure", "difference", "verdict"),
    )
    check("gold_validation_report", "1 3 1 1 1 2 7 False")
    long_series_row = "long 1 dgs10_avg 3 2 5 4 2024-02-02 present 4 differs"
    check(
        "month_close_check",
        f"""{long_series_row}; late 1 dff_avg 0 0 _ _ 2024-01-31 awaited _ _;
        holed 1 sofr_avg 0 0 _ _ 2024-03-01 absent _ _;
        none 1 dgs2_avg 0 0 _ _ _ no_data 3 gold_only""",
        month=date(2024, 2, 15),
    )
    check(
        "month_close_check",
        long_series_row,
        month=date(2024, 2, 1),
        series_ids=["long"],
    )
