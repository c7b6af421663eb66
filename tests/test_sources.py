"""Tests for reading trips, erasure lists and zone lookups. The malformed lines are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.plans import preparation, quality, report_job, reports
from kerbside.sinks import files
from kerbside.sources import csv_inputs
from kerbside.sources.schemas import (
    CORE_COLUMNS,
    PICKUP_CELL,
    PICKUP_TIME,
    SchemaError,
    conform_to_schema,
)
from tests.support import (
    assert_rows_equal,
    at,
    make_file_lines,
    trip,
    write_inputs,
    write_table,
)

ERASURE_LINES = {
    "12": 12,
    "+007": 7,
    "-3": -3,
    '"5",by letter': 5,
    "9223372036854775807": 2**63 - 1,
    "9223372036854775808": None,
    " 6": None,
    "6 ": None,
    "2.0": None,
    "1e3": None,
    "٣": None,
    '"8': None,
    ",4": None,
    "taxi_id": None,
}

ZONE_LINES = {
    "255,Quay,Isle": (255, "Quay", "Isle"),
    '"16","Mill, \\"Old\\"",North,surplus': (16, 'Mill, "Old"', "North"),
    "-1, Padded ,North ": (-1, " Padded ", "North "),
    "7, ,North": (7, " ", "North"),
    "17,,North": (17, None, "North"),
    '17,"",North': (17, None, "North"),
    "18,Alone": (18, "Alone", None),
    "ff,Hex,North": (None, "Hex", "North"),
    "#1,Comment,North": (None, "Comment", "North"),
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_erasure_ids_are_parsed_as_null(spark, tmp_path, line_end):
    file = tmp_path / "erased.csv"
    file.write_bytes(line_end.join(["1", "", *ERASURE_LINES, "  "]).encode())
    actual = csv_inputs.read_erasure_list(spark, str(file))
    assert_rows_equal(actual, [(taxi,) for taxi in ERASURE_LINES.values()])


def test_raw_erasure_lines_are_parsed_like_csv_files(spark, tmp_path):
    lines = make_file_lines(
        "a.csv", "1", "", *ERASURE_LINES, "  ", "44" + ",x" * 30_000
    )
    actual = preparation.load_erasure_files(
        spark, write_inputs(tmp_path, erasure_file_lines=lines)
    )
    assert_rows_equal(
        actual, [("a.csv", taxi) for taxi in [*ERASURE_LINES.values(), 44]]
    )


def test_corrupt_erasure_line_is_parsed_as_null_without_affecting_next_line(
    spark, tmp_path
):
    lines = make_file_lines("a.csv", "id", "1\uffff2", "3", "\ufffe4\ufffe")
    actual = preparation.load_erasure_files(
        spark, write_inputs(tmp_path, erasure_file_lines=lines)
    )
    assert_rows_equal(actual.select("taxi_id"), [(None,), (3,), (None,)])


def test_zone_files_are_read_by_position_and_untrimmed(spark, tmp_path):
    file = tmp_path / "zones.csv"
    file.write_text("\n".join(["borough,zone,h3_index", *ZONE_LINES]), encoding="utf-8")
    assert_rows_equal(csv_inputs.read_zone_cells(spark, str(file)), ZONE_LINES.values())


def test_raw_zone_lines_are_parsed_like_csv_files_and_get_hex_keys(spark, tmp_path):
    lines = make_file_lines("z.csv", "1,Header,North", *ZONE_LINES, " ")
    actual = preparation.load_zone_files(
        spark, write_inputs(tmp_path, zone_file_lines=lines)
    )
    expected = [
        ("z.csv", zone, borough, cell_id and format(cell_id % 2**64, "x"))
        for cell_id, zone, borough in ZONE_LINES.values()
    ]
    assert_rows_equal(actual, expected)


def test_unparseable_timestamps_are_counted_and_dropped(spark, tmp_path, caplog):
    times = [
        "2015-02-15 0:00:00.0",
        "2015-02-15 0:00:00.000001",
        "2015-02-30 1:00:00",
        None,
    ]
    data_dir = write_inputs(
        tmp_path, text_time_trips=[trip() | {PICKUP_TIME: t} for t in times]
    )
    actual = preparation.load_text_time_trips(spark, data_dir).select(PICKUP_TIME)
    assert_rows_equal(actual, [(at("2015-02-15"),)])
    assert "2 rows have an unreadable pickup time" in caplog.text


def test_profile_reads_exactly_the_matching_files(spark, tmp_path):
    for taxi, name in enumerate(["trips_1", "trips_2", "resent_trips"]):
        write_table(tmp_path / f"{name}.parquet", "trips", [trip(taxi), trip(None)])
    actual = quality.profile_trip_files(spark, str(tmp_path)).filter(
        "column_name = 'taxi_id'"
    )
    assert_rows_equal(actual, [("taxi_id", 4, 2, 2)])


def write_delivery_with_invalid_file(folder, invalid_index, column, values=None) -> str:
    """Write three trip files, one with ``column`` dropped or replaced by the given ``values``."""
    data_dir = write_inputs(folder, erased_taxis=[7])
    for index, name in enumerate(["trips", "trips_1", "trips_2 [new]"]):
        file = folder / f"{name}.parquet"
        write_table(file, "trips", [trip(7)])
        if index == invalid_index:
            table = pq.read_table(file).drop_columns(column)
            pq.write_table(
                table.append_column(column, pa.array(values)) if values else table, file
            )
    return data_dir


@pytest.mark.parametrize("position", [0, 1, 2], ids=["first", "middle", "last"])
@pytest.mark.parametrize("values", [None, ["7"]], ids=["missing", "mistyped"])
def test_schema_error_in_any_file_fails_jobs(spark, tmp_path, position, values):
    data_dir = write_delivery_with_invalid_file(
        tmp_path / "in", position, "taxi_id", values
    )
    with pytest.raises(SchemaError, match="taxi_id"):
        quality.profile_trip_files(spark, data_dir)
    with pytest.raises(SchemaError, match="taxi_id"):
        report_job.trip_insights_job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "column, values",
    [
        *((name, None) for name in CORE_COLUMNS),
        (PICKUP_TIME, ["noon"]),
        (PICKUP_CELL, [5]),
    ],
)
def test_schema_error_reports_file_and_column(spark, tmp_path, column, values):
    data_dir = write_delivery_with_invalid_file(tmp_path, 1, column, values)
    with pytest.raises(SchemaError, match=f"trips_1.parquet.*{column}"):
        quality.profile_trip_files(spark, data_dir)


def test_jobs_read_same_trip_files_including_those_with_all_null_ids(spark, tmp_path):
    data_dir = write_inputs(tmp_path, trips=[trip(17 - 2**63)])
    write_table(tmp_path / "trips_late.parquet", "trips", [trip(None), trip(None)])
    assert_rows_equal(reports.pickups_by_zone(spark, data_dir), [("A", 3)])
    totals = (
        report_job.reconcile_report_totals(spark, data_dir).drop("report").distinct()
    )
    assert_rows_equal(totals, [(3, 3, True)])


def test_zone_names_keep_unicode_noncharacters(spark, tmp_path):
    name = "a\uffffb\ufffec\ufdd0b"
    lines = make_file_lines("z.csv", "header", f"1,{name},North", "2,Next,North")
    actual = preparation.load_zone_files(
        spark, write_inputs(tmp_path, zone_file_lines=lines)
    )
    assert_rows_equal(actual.select("zone"), [(name,), ("Next",)])


def test_conform_to_schema_casts_compatible_types_and_reports_all_mismatches(spark):
    df = spark.sql("SELECT 1 AS id, 2.50 AS fare, 'noon' AS t")
    conformed = conform_to_schema(df, {"id": "bigint", "fare": "double"}, "delivery")
    assert conformed.dtypes == [("id", "bigint"), ("fare", "double"), ("t", "string")]
    expected_error = "column t is string, not timestamp_ntz; column miles is missing"
    with pytest.raises(SchemaError, match=expected_error):
        conform_to_schema(df, {"t": "timestamp_ntz", "miles": "double"}, "delivery")


def test_csv_report_round_trip_is_lossless(spark, tmp_path):
    names = [
        "",
        None,
        " a ",
        'say "a"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\\",
        '\\"',
        "#a",
        "\U0001f695",
    ]
    rows = [(name, 0.1 + 0.2) for name in [*names, "zone", "null", "x" * 50_000]]
    report = spark.createDataFrame(
        [*rows, ("no fare", None)], "zone string, fare double"
    )
    assert sorted(
        files.publish_report(report, str(tmp_path)).collect(), key=repr
    ) == sorted(report.collect(), key=repr)
