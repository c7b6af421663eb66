"""End-to-end tests for the report job and CLI, from input files to published reports."""

import json
from pathlib import Path

import pytest

from kerbside import cli
from kerbside.config import JobConfig
from kerbside.plans import report_job
from kerbside.plans.catalog import discover_jobs
from kerbside.sources.schemas import SchemaError
from kerbside.workspace import get_shared_folder
from tests.support import (
    assert_rows_equal,
    cell,
    cell_number,
    read_csv_lines,
    stopped_at,
    trip,
    write_inputs,
    write_table,
)


@pytest.fixture
def config_path(tmp_path):
    """Write a job config and its inputs, and return the config path.

    The trips glob matches two of the three trip files. The erasure list and zone lookup are CSV.
    """
    write_table(
        tmp_path / "trips/day_1.parquet", "trips", [trip(1), trip(2, miles=8.0)]
    )
    write_table(
        tmp_path / "trips/day_2.parquet", "trips", [trip(3, miles=30.0), trip(7)]
    )
    write_table(tmp_path / "trips/draft.parquet", "trips", [trip(4)])
    (tmp_path / "erased.csv").write_text("id\n7\nunreadable\n")
    zones = [
        f"{cell_number(1)},A,Centre",
        f'{cell_number(2)},"B, East",North',
        "9,C,Isle",
    ]
    (tmp_path / "zones.csv").write_text(
        "\n".join(["cell,name,part", *zones, zones[-1]])
    )
    settings = {
        "trips_path": f"{tmp_path}/trips/day_*.parquet",
        "erasure_list_path": f"{tmp_path}/erased.csv",
        "zones_path": f"{tmp_path}/zones.csv",
        "output_path": f"{tmp_path}/out",
        "max_distance": 20,
    }
    (tmp_path / "job.json").write_text(json.dumps(settings))
    return str(tmp_path / "job.json")


def published(output_dir: Path) -> dict[int, list[str]]:
    return {
        number: read_csv_lines(output_dir / f"insight_{number}")
        for number in range(1, 8)
    }


STATS_HEADER = "number_of_dropoffs,average_total_fare,average_trip_distance"
EXPECTED_FILES = {
    1: [
        "trip_distance,average_total_fare,number_of_trips",
        "2,10.0,1",
        "8,10.0,1",
        "30,10.0,1",
    ],
    2: ["zone,number_of_pickups", "A,2"],
    3: ["zone,number_of_pickups", "Centre,2"],
    4: [f"zone,{STATS_HEADER}", '"B, East",2,10.0,5.0'],
    5: [f"borough,{STATS_HEADER}", "North,2,10.0,5.0"],
    6: ["pickup_zone,dropoff_zone,number_of_dropoffs,rank", 'A,"B, East",2,1'],
    7: ["hour_of_day,average_trips", "12,2.0"],
}


def test_job_publishes_all_reports_and_flags_duplicate_cells(
    spark, config_path, tmp_path, caplog
):
    report_job.run(spark, config_path)
    assert published(tmp_path / "out") == EXPECTED_FILES
    assert read_csv_lines(tmp_path / "out" / report_job.DUPLICATE_CELLS_FOLDER)[1:] == [
        "9,2,2,1"
    ]
    assert "1 cells are listed more than once" in caplog.text


def test_rerun_overwrites_partial_output_of_interrupted_run(
    spark, config_path, odd_data, tmp_path
):
    with stopped_at(report_job.ReportSpec, "write", call=4):
        report_job.trip_insights_job(spark, odd_data, str(tmp_path / "out"))
    # Simulate a partial file left by a task that was killed mid-write.
    orphan_file = tmp_path / "out/insight_2/_temporary/0/part-00000.csv"
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_text("zone,number_of")

    report_job.run(spark, config_path)
    assert published(tmp_path / "out") == EXPECTED_FILES


def test_job_fails_before_publishing_if_a_column_is_missing(
    spark, config_path, tmp_path
):
    trips = spark.read.parquet(f"{tmp_path}/trips/draft.parquet")
    trips.drop("fare_amount").write.parquet(f"{tmp_path}/no_fares")
    settings = json.loads(Path(config_path).read_text()) | {
        "trips_path": f"{tmp_path}/no_fares"
    }
    Path(config_path).write_text(json.dumps(settings))
    with pytest.raises(SchemaError, match="fare_amount is missing"):
        report_job.run(spark, config_path)
    assert not (tmp_path / "out").exists()


def test_job_leaves_no_copy_of_the_erasure_list(spark, odd_data, tmp_path):
    report_job.trip_insights_job(spark, odd_data, str(tmp_path))
    with stopped_at(report_job.ReportSpec, "write"):
        report_job.trip_insights_job(spark, odd_data, str(tmp_path))
    assert not list(Path(get_shared_folder(spark)).glob("*/erased_taxis"))


def test_reconciliation_detects_stale_reports(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    report_job.trip_insights_job(
        spark, write_inputs(tmp_path / "old", trips=[trip()]), output_dir
    )
    new_data_dir = write_inputs(tmp_path / "new", trips=[trip(), trip(end=cell(99))])
    actual = report_job.reconcile_report_totals(
        spark, new_data_dir, output_dir, republish=False
    )
    assert_rows_equal(
        actual,
        [(1, 2, 1, False), *((number, 1, 1, True) for number in (2, 3, 4, 5, 7))],
    )


def test_example_config_matches_defaults(spark):
    example = Path(__file__).parents[1] / "examples" / "report_job.json"
    assert JobConfig.load(spark, str(example)) == JobConfig.load(spark) == JobConfig()


def test_unknown_setting_or_missing_config_file_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="trip_path"):
        JobConfig.from_settings({"trip_path": "trips"})
    with pytest.raises(FileNotFoundError):
        JobConfig.load(spark, str(tmp_path / "absent.json"))


def test_cli_runs_configured_job(spark, config_path, tmp_path, capsys):
    cli.run(
        spark, cli.build_parser().parse_args(["reports", "--config-path", config_path])
    )
    assert published(tmp_path / "out") == EXPECTED_FILES
    assert "B, East" in capsys.readouterr().out


def test_cli_passes_rules_and_saves_result(spark, tmp_path):
    trips = [trip(), trip(miles=4.0, end=3), trip(time="2015-03-01 10:00", end=4)]
    data_dir = write_inputs(tmp_path / "in", trips=trips)
    output_dir = str(tmp_path / "result")
    options = [
        "--max-distance",
        "3",
        "--period-end",
        "2015-03-02",
        "--save-as",
        output_dir,
    ]
    cli.run(
        spark, cli.build_parser().parse_args(["trips_by_zone_pair", data_dir, *options])
    )
    assert_rows_equal(spark.read.parquet(output_dir), [("A", "B", 1), ("A", "D", 1)])


def test_every_job_has_cli_command_and_readme_entry():
    parser = cli.build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in discover_jobs().items():
        assert parser.parse_args([name, "data"]).job is job
        assert f"`{name}`" in readme
