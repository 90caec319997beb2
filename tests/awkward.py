"""Small test tables dense with edge cases: ties, nulls, duplicates, extremes and malformed text.

Values are sampled from short lists to force collisions. All data is synthetic, including the
API keys and the corrupted response bodies.
"""

import json
import random
from datetime import date, datetime, timedelta

from macrolake.measures import OBSERVED_MEASURES
from macrolake.plans.queries import BACKFILL_RUN
from macrolake.sources import specs
from tests.support import make_daily_rows, month_key

_SERIES = [f"S{i}" for i in range(26)] + ["s1", "S1 ", 'Ünï,"code']
_RUNS = [f"run-{letter}" for letter in "abcdefghijk"] + [BACKFILL_RUN.lower()]
_DATES = [
    date(1969, 12, 31),
    date(2023, 12, 31),
    *(date(2024, 1, day) for day in (1, 2, 6)),
    *(date(2024, month, day) for month, day in [(2, 29), (3, 31), (10, 31)]),
    *(
        date(2025, month, day)
        for month, day in [(1, 1), (2, 1), (2, 28), (3, 1), (4, 1), (4, 30)]
    ),
]
# Timestamps around a cutoff and around the daylight saving time gap in New York.
_TIMES = [
    datetime(2026, 2, 28, 23, 59, 59),
    datetime(2026, 3, 1),
    datetime(2026, 3, 7, 3),
    datetime(2026, 3, 8, 1, 59, 59),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 3),
]
_NUMBERS = [
    "1",
    "1",
    "2.5",
    "0",
    "-0.000001",
    "0.000002",
    "1.005",
    "-3.00005",
    "2000000.5",
]
_VALUE_TEXTS = [
    *_NUMBERS,
    *(".", ".", " .", "", None, "NaN", "1,000"),
    *(" 2.5 ", "+1", "25e-1", "1.2345675", "1234567890123"),
]
_BAD_DATES = [
    "2026-02-30",
    "2024-1-02",
    " 2024-01-02",
    "2024",
    "",
    "2024-01-02T00",
    "0000-01-01",
]
_BROKEN_BODIES = [
    "",
    "<html>",
    '{"observations": [{"date"',
    "[]",
    "null",
    "{} x",
    "{'a': 1}",
]
_URLS = [
    None,
    "h://s?api_key=k1",
    "h://s?api_key=&a=1&api_key=k 2&b=2",
    "h://" + "u" * 500,
]
_TEXTS = [None, "", "Rate", " rate ", "ÉTÉ", "été", 'a "b",\nc']
_JOBS = ["load_silver_from_bronze"] * 2 + ["load_bronze_raw", "load_silver_trial"]
_STATUSES = ["STARTED", "SUCCESS", "FAILED", "FAILED"]


def generate_edge_case_tables(seed: int = 1) -> dict[specs.TableSpec, list[dict]]:
    generator = _RandomDataGenerator(seed)
    payloads = [generator.payload(raw_id) for raw_id in range(2**33, 2**33 + 450, 3)]
    return {
        specs.FETCH_RESPONSES: generator.responses(
            lambda: generator.observations_body(faults=0.15)
        ),
        specs.METADATA_RESPONSES: generator.responses(generator.metadata_body),
        specs.PAYLOADS: payloads,
        specs.CATALOG: [
            generator.catalog_entry(i, series_id)
            for i, series_id in enumerate(_SERIES)
            if i != 20
        ],
        specs.SERIES: [
            generator.series(series_id) for series_id in _SERIES[3:] + ["retired"]
        ],
        specs.OBSERVATIONS: [
            *(generator.observation(payloads) for _ in range(600)),
            *generator.long_series(),
            *generator.yields(),
        ],
        specs.CALENDAR: [
            _calendar_row(date(2023, 6, 1) + timedelta(day))
            for day in range(680)
            if day % 13
        ],
        specs.FACT: [
            generator.month(economy_id, month)
            for economy_id in range(13)
            for month in range(1, 70)
            if generator.has_month(economy_id, month)
        ],
        specs.RUN_LOG: [generator.log_row() for _ in range(700)],
        specs.TRACKER: [generator.attempt() for _ in range(60)],
    }


def _calendar_row(day: date) -> dict:
    return {
        "date_key": int(day.strftime("%Y%m%d")),
        "calendar_date": day,
        "year_num": day.year,
        "quarter_num": (day.month + 2) // 3,
        "month_num": day.month,
        "month_name": day.strftime("%B"),
        "week_start_date": day - timedelta(day.isoweekday() % 7),
        "is_month_end": (day + timedelta(1)).day == 1,
    }


class _RandomDataGenerator(random.Random):
    def any_case(self, text: str) -> str:
        return self.choice([text, text.upper()])

    def observations_body(self, faults: float) -> str:
        if self.random() < faults:
            return self.choice(_BROKEN_BODIES)
        dates = [day.isoformat() for day in self.choices(_DATES, k=self.randrange(12))]
        if self.random() < 0.2:
            dates.append(None)
        if self.random() < faults:
            dates += self.choices(_BAD_DATES, k=2)
        self.shuffle(dates)
        observations = [
            {"date": day, "value": self.choice(_VALUE_TEXTS), "note": [1]}
            for day in dates
        ]
        return json.dumps(
            {"observations": observations} if self.random() < 0.95 else {}
        )

    def metadata_body(self) -> str:
        fields = [
            "title",
            "units",
            "frequency",
            "frequency_short",
            "seasonal_adjustment",
        ]
        fields.append("seasonal_adjustment_short")
        series_metadata = [
            {field: self.choice(_TEXTS) for field in self.sample(fields, 5)}
            for _ in range(self.choice([0, 1, 1, 1, 2]))
        ]
        valid_body = json.dumps({"seriess": series_metadata})
        return (
            valid_body if self.random() < 0.85 else self.choice([*_BROKEN_BODIES, "{}"])
        )

    def responses(self, make_body) -> list[dict]:
        rows = [
            {
                "response_id": response_id,
                "run_id": self.choice(
                    ["new", "newer", "next", f"new-{response_id % 9}", "run-a"]
                ),
                "fetched_ts_utc": self.choice(_TIMES),
                "series_id": self.choice(_SERIES),
                "source_url": self.choice(_URLS),
                "http_status_code": self.choice(
                    [200] * 12 + [399, 400, 429, 503, None]
                ),
                "response_json": make_body() if self.random() < 0.95 else None,
            }
            for response_id in range(5, 400, 5)
        ]
        return rows + self.choices(rows, k=20)

    def payload(self, raw_id: int) -> dict:
        run_id = self.choice(_RUNS)
        return {
            "raw_id": raw_id,
            "run_id": run_id,
            "ingestion_ts_utc": self.choice(_TIMES),
            "series_id": self.choice(_SERIES + ["S2"] * 12),
            "source_url": self.choice(_URLS),
            "response_json": self.observations_body(
                faults=0.4 if run_id in _RUNS[2:5] else 0
            ),
        }

    def catalog_entry(self, index: int, series_id: str) -> dict:
        measures = [
            *OBSERVED_MEASURES,
            *OBSERVED_MEASURES,
            "dff_avg",
            "t10y2y_avg",
            "DFF_AVG",
        ]
        return {
            "series_id": series_id,
            "series_name": self.choice(["Rate", "ÉTÉ"]),
            "native_frequency": self.choice("DDWMQX"),
            "units": self.choice([None, ""]),
            "seasonal_adjustment": "NSA",
            "economy_id": index // 8 % 2 if index < 24 else 2**40,
            "measure": measures[index] if index < len(measures) else None,
        }

    def series(self, series_id: str) -> dict:
        return {
            "series_id": series_id,
            "series_name": self.choice(
                ["Rate", "Rate", "Rate", "rate", "é" * 255, "n" * 256]
            ),
            "native_frequency": "D",
            "units": self.choice([None, ""]),
            "seasonal_adjustment": "NSA",
            "source": "x",
        }

    def observation(self, payloads: list[dict]) -> dict:
        payload = self.choice(payloads)
        return {
            "series_id": (
                payload["series_id"] if self.random() < 0.9 else self.choice(_SERIES)
            ),
            "observation_date": self.choice([*_DATES, None]),
            "observation_value": self.choice([*_NUMBERS, None, None]),
            "is_missing": self.random() < 0.1,
            "native_frequency": self.choice("DDWMQU"),
            "run_id": payload["run_id"] if self.random() < 0.9 else "RUN-Z",
            "source_raw_id": self.choice(
                [None, payload["raw_id"], payload["raw_id"], 7]
            ),
        }

    def long_series(self) -> list[dict]:
        """Generate a series near the maximum storable value, with spikes and a constant period."""
        fractional_parts = (
            [self.choice([0, 1, 2, 3] * 8 + [40, 900]) for _ in range(120)]
            + [5] * 31
            + [9]
        )
        return [
            {
                "series_id": "S25",
                "observation_date": date(2022, 1, 1) + timedelta(day),
                "observation_value": f"999999999999.{fractional_part:06}",
                "native_frequency": "D",
            }
            for day, fractional_part in enumerate(fractional_parts)
        ]

    def yields(self) -> list[dict]:
        """Generate long- and short-term yield series with crossovers, ties and missing values."""
        return [
            row
            for series_id in ("S0", "S1")
            for row in make_daily_rows(
                series_id, self.choices([1, 2, 3, None], k=70), date(2022, 6, 1)
            )
        ]

    def has_month(self, economy_id: int, month: int) -> bool:
        return month == 40 or (economy_id < 12 and self.random() < 0.9)

    def month(self, economy_id: int, month: int) -> dict:
        def sample_value():
            if economy_id == 2:
                return 0.1
            return self.choice(
                [None, None, 0, -1.5, 1.5, 0.25, self.randrange(1, 999) / 100]
            )

        return {
            **{column: sample_value() for column in specs.FACT.columns},
            "economy_id": economy_id,
            "month_key": month_key(2020, month),
            "t10y2y_avg": self.choice(
                [sample_value(), sample_value(), "0.000001", "1.500002"]
            ),
            "load_ts_utc": self.choice([datetime(2024, 1, 31, 23), *_TIMES[:2]]),
        }

    def log_row(self) -> dict:
        return {
            "job_name": self.choice(_JOBS),
            "run_id": self.any_case(
                self.choice([*_RUNS, f"rare-{self.randrange(40)}"])
            ),
            "series_id": self.choice(
                [None, None, None, "S1", "S1", "S2", self.choice(_SERIES)]
            ),
            "status": self.choice(_STATUSES),
            "message": self.choice([*_TEXTS, "m" * 2001]),
            "row_count": self.choice([None, 0, 5]),
            "started_utc_dt": self.choice(_TIMES),
            "finished_utc_dt": self.choice([None, *_TIMES]),
        }

    def attempt(self) -> dict:
        status = self.choice([*_STATUSES, "PARTIAL", "success"])
        run_ids = (
            [*_RUNS[:3], "run-z", "archived"] if status == "SUCCESS" else _RUNS[:9]
        )
        return {
            "run_id": self.any_case(self.choice(run_ids)),
            "job_name": self.choice(_JOBS),
            "status": status,
            "total_rows_staged": self.choice([None, 0, 45, 1000]),
        }
