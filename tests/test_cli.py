import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from macrolake.cli import main
from macrolake.sources import specs
from tests.support import make_response_body, collect_sorted_tuples, write_file


def test_end_to_end_from_landed_json_to_extract_and_queries(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    response = {
        "response_id": 1,
        "run_id": "first",
        "fetched_ts_utc": "2024-04-02T06:00:00",
        "series_id": "UNRATE",
        "http_status_code": 200,
        "response_json": make_response_body(
            ("2024-01-01", "4"), ("2024-02-01", "5"), ("2024-03-01", "6")
        ),
    }
    (landing_dir / "responses.json").write_text(json.dumps(response))

    def run(command, *arguments):
        assert main([command, warehouse_dir, *arguments], spark) == 0
        return capsys.readouterr().out.strip()

    assert "silver_observations" in run("bootstrap")
    stdout = run(
        "refresh", str(landing_dir), "--format", "json", "--now", "2024-04-02T07:00:00"
    )
    assert "unreconciled_cells" in stdout and "false" not in stdout
    (extract_path,) = Path(stdout.splitlines()[-1]).glob("*.csv")
    assert extract_path.read_text().splitlines()[-1] == (
        "1,20240331,2024-03-31,2024,1,3,March,,,,,,,,6.0000,,1.0000,2024-04-02 07:00:00"
    )
    assert "rising" in run("query", "stress_trend")
    assert "observation_key: 0 of 3" in run("check")
    assert "|9 " in run(
        "query", "latest_observation", "--series", "UNRATE", "--now", "2024-03-10"
    )
    assert "match" in run(
        "query", "month_close_check", "--month", "2024-02", "--series", "UNRATE"
    )
    with pytest.raises(SystemExit, match="no --series"):
        run("query", "kpi_cards", "--series", "UNRATE")
    run("compact", "--buckets", "2")
    assert "Unemployment Rate" in run("sql", "SELECT series_name FROM silver_series")
    run("stream", "fetch-health", str(landing_dir), "--format", "json")
    assert (Path(warehouse_dir) / "ops" / "fetch_health").exists()


def test_pipeline_stages_run_individually(spark, warehouse, tmp_path, capsys):
    response = {
        "http_status_code": 200,
        "response_json": make_response_body(("2024-01-01", "4")),
    }
    rows = [response | {"series_id": "UNRATE", "run_id": "only"}]
    landing_path = write_file(tmp_path / "landing.parquet", specs.FETCH_RESPONSES, rows)
    for command, *arguments in [
        ["bootstrap"],
        ["profile", landing_path, landing_path],
        ["ingest", landing_path],
        ["load", "--run-id", "ONLY", "--batch-size", "50", "--job-name", "repair"],
        ["rebuild"],
        ["repair"],
        ["archive", str(tmp_path / "archive")],
        ["seed-calendar"],
        [
            "refresh-calendar",
            "--today",
            "2030-01-01",
            "--lookback",
            "1",
            "--lookahead",
            "1",
        ],
        ["build", "--now", "2024-02-01"],
        ["export"],
    ]:
        assert main([command, warehouse.location, *arguments], spark) == 0
    assert collect_sorted_tuples(
        warehouse.read(specs.TRACKER), "job_name", "batch_size"
    ) == [("repair", 50)]
    assert warehouse.read(specs.CALENDAR).count() == 731 + 3
    fact = collect_sorted_tuples(
        warehouse.read(specs.FACT), "unemployment_rate", "load_ts_utc"
    )
    assert fact == [(4, datetime(2024, 2, 1))]
    assert Path(capsys.readouterr().out.splitlines()[-1]).is_dir()


def test_check_fails_on_adopted_tables_with_rule_violations(spark, tmp_path, data_dirs):
    data_dir = data_dirs["awkward"]
    adopt_args = ["bootstrap", str(tmp_path), "--adopt", data_dir]
    with pytest.raises(SystemExit, match="--catalog"):
        main(adopt_args, spark)
    assert (
        main([*adopt_args, "--catalog", f"{data_dir}/series_catalog.parquet"], spark)
        == 0
    )
    assert main(["check", str(tmp_path)], spark) == 1


def test_land_preserves_response_body_and_uses_file_name_as_series_id(
    spark, tmp_path, capsys
):
    bodies = {
        "A+B C": '{\n  "observations": []\n}\n',
        "DGS10": make_response_body(("2024-01-02", "3.9")),
    }
    for series_id, body in bodies.items():
        (tmp_path / f"{series_id}.json").write_text(body)
        os.utime(tmp_path / f"{series_id}.json", (0, 86_400))
    assert main(["land", str(tmp_path / "warehouse"), str(tmp_path)], spark) == 0
    landed_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted_tuples(
        landed_df, "series_id", "response_json", "fetched_ts_utc"
    ) == [(series_id, body, datetime(1970, 1, 2)) for series_id, body in bodies.items()]
    assert landed_df.select("response_id").distinct().count() == 2


def test_stream_ingests_runs_exactly_once_after_batch_ingestion(
    spark, warehouse, tmp_path, capsys
):
    def run(command, *arguments):
        assert main([command, warehouse.location, *arguments], spark) == 0
        return capsys.readouterr().out.strip()

    def land_response(value):
        (tmp_path / "UNRATE.json").write_text(make_response_body(("2024-01-01", value)))
        return run("land", str(tmp_path))

    response = {
        "series_id": "UNRATE",
        "http_status_code": 200,
        "response_json": make_response_body(),
    }
    run("bootstrap")
    run(
        "ingest",
        write_file(tmp_path / "other.parquet", specs.FETCH_RESPONSES, [response] * 3),
    )
    run("ingest", land_response("1"))
    for value in "23":
        land_response(value)
        run("stream", "bronze", f"{warehouse.location}/landing")
    run("load")
    payloads = collect_sorted_tuples(
        warehouse.read(specs.PAYLOADS), "raw_id", "response_json"
    )
    assert [body for _, body in payloads[3:]] == [
        make_response_body(("2024-01-01", value)) for value in "123"
    ]
    assert collect_sorted_tuples(
        warehouse.read(specs.OBSERVATIONS), "observation_value"
    ) == [(3,)]
