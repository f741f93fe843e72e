from pathlib import Path

import pytest

from flagfall import storage
from flagfall.frames import literal_table
from flagfall.sources import upsert
from tests import town
from tests.compare import rows

SCHEMA = "zone int, fares double, period string"
FIRST_BATCH = [(1, 10.0, "2025-02"), (2, 20.0, "2025-03"), (3, 30.0, "2025-03")]
SECOND_BATCH = [(2, 5.0, "2025-03"), (4, 40.0, "2025-04")]
EXPECTED_TOTALS = [
    (1, 10.0, "2025-02"),
    (2, 25.0, "2025-03"),
    (3, 30.0, "2025-03"),
    (4, 40.0, "2025-04"),
]


@pytest.fixture
def add(spark, out_dir):
    """Return a function that adds a batch to the stored totals and reads the table back."""

    def accumulate_batch(increments: list[tuple], batch_id: int):
        upsert.accumulate(
            literal_table(spark, increments, SCHEMA),
            out_dir,
            ["zone"],
            batch_id,
            "period",
        )
        return storage.read_or_empty(spark, out_dir, SCHEMA)

    return accumulate_batch


def test_first_batch_is_written_without_journal(add, out_dir):
    assert rows(add(FIRST_BATCH, 0)) == FIRST_BATCH
    assert not Path(out_dir, "_journal").exists()


def test_merge_finds_affected_partitions_without_extra_query(add, monkeypatch):
    totals_df = add(FIRST_BATCH, 0)
    with monkeypatch.context() as patch:
        patch.setattr(type(totals_df), "collect", town.stop)
        totals_df = add(SECOND_BATCH, 1)
    assert rows(totals_df) == EXPECTED_TOTALS


def test_merge_queries_partitions_when_observed_metrics_are_missing(add, monkeypatch):
    monkeypatch.setattr(upsert, "observed", lambda observation: {})
    add(FIRST_BATCH, 0)
    assert rows(add(SECOND_BATCH, 1)) == EXPECTED_TOTALS


def test_replay_completes_partially_written_first_batch(add, monkeypatch):
    original_write = storage.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(town.SimulatedCrash):
        patch.setattr(
            storage,
            "replace_partitions",
            lambda df, *args: town.stop(original_write(df.filter("zone = 2"), *args)),
        )
        add(FIRST_BATCH, 0)
    for _ in range(2):
        assert rows(add(FIRST_BATCH, 0)) == FIRST_BATCH


@pytest.mark.parametrize("empty_batches", [0, 1])
def test_accumulates_null_and_duplicate_keys(add, empty_batches):
    for batch_id in range(empty_batches):
        assert rows(add([], batch_id)) == []
    edge_cases = [
        (None, 1.0, "2025-03"),
        (1, None, "2025-03"),
        *[(2, 3.0, "2025-03")] * 2,
    ]
    assert rows(add(edge_cases, 1), "zone", "fares") == [
        (None, 1.0),
        (1, None),
        (2, 6.0),
    ]
    assert rows(add(edge_cases, 2), "zone", "fares") == [
        (None, 2.0),
        (1, None),
        (2, 12.0),
    ]
