import logging

import pytest

from flagfall.cli import main
from flagfall.operators import expectations as expect
from flagfall.plans.quality.gate import gate_dry_run
from flagfall.plans.quality.raw_files import schema_drift_report, validate_raw_months
from flagfall.sources.inputs import FIRST_LAYOUT
from tests import town
from tests.compare import rows
from tests.town import file_of, trip

RAW_COLUMN_NAMES = {
    name.lower(): name
    for name in ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
}
FOOTER = [
    (RAW_COLUMN_NAMES.get(name, name), str(dtype))
    for name, dtype in town.trip_schema(FIRST_LAYOUT).items()
]
SOUND, DRIFTED, UNREADABLE = (file_of(f"2023-0{month}") for month in (1, 2, 3))


@pytest.fixture(scope="module")
def three_files(tmp_path_factory):
    trips = [
        trip("2023-01-02 08:00", pulocationid=265),
        trip("2023-02-02 08:00", pulocationid=266),
        trip("2023-02-02"),
    ]
    listing = [
        (SOUND, FOOTER),
        (DRIFTED, [*FOOTER[:-1], ("Airport_fee", "double")]),
        (UNREADABLE, None),
    ]
    return town.build_input_folder(
        tmp_path_factory.mktemp("three_files"), trips, trip_files=listing
    )


def test_validation_reports_every_file_and_logs_failures(spark, three_files, caplog):
    with caplog.at_level(logging.INFO, "flagfall"):
        report_df = validate_raw_months(spark, three_files)
    assert rows(report_df, "file_name", "checks", "checks_passed", "file_success") == [
        (SOUND, 5, 5, True),
        (SOUND, 40, 40, True),
        (DRIFTED, 5, 4, False),
        (DRIFTED, 40, 37, False),
        (UNREADABLE, 5, 5, False),
        (UNREADABLE, 40, 0, False),
    ]
    assert f"{DRIFTED} fails between(pulocationid): 1 of 2 rows, 50.000%" in caplog.text


def test_cli_fails_only_for_invalid_or_missing_file(spark, three_files):
    command = ["validate_raw_months", "--data", three_files, "--file"]
    assert main([*command, SOUND]) == 0
    assert main([*command, DRIFTED]) == 1
    with pytest.raises(FileNotFoundError):
        main([*command, file_of("2023-04")])


def test_checks_skip_nulls_and_handle_missing_column(spark, tmp_path):
    data_dir = town.build_input_folder(
        tmp_path, [trip(tip_amount=tip) for tip in (None, 0.0, 5.0, 5.01, -1.0)]
    )
    checks = [
        expect.between("tip_amount", 0, 5),
        expect.between("extra", 0),
        expect.not_null("rider's name"),
    ]
    assert rows(gate_dry_run(spark, data_dir, checks=checks)) == [
        ("between", "extra", True, 5, 0, None),
        ("between", "tip_amount", False, 5, 2, 50.0),
        ("not_null", "rider's name", False, 5, None, None),
    ]


def test_schema_drift_is_reported_against_previous_trip_file(spark, tmp_path):
    listing = [
        (file_of("2023-01"), [("fee", "int32"), ("gone", "string"), ("untyped", None)]),
        ("notes.txt", [("other", "string")]),
        (file_of("2023-05"), [("Fee", "int64"), ("fee", "int32"), (None, "double")]),
        (file_of("2023-06"), None),
    ]
    assert rows(
        schema_drift_report(
            spark, town.build_input_folder(tmp_path, trip_files=listing)
        )
    ) == [
        (file_of("2023-05"), "fee", "renamed", "fee", "Fee"),
        (file_of("2023-05"), "fee", "retyped", "int32", "int64"),
        (file_of("2023-05"), "gone", "removed", "string", None),
        (file_of("2023-06"), "fee", "removed", "int64", None),
    ]
