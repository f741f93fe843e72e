from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from flagfall import storage
from flagfall.cli import main
from tests import town
from tests.compare import rows
from tests.town import trip


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a stub SparkSession whose SparkContext has no checkpoint directory set yet."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_output_defaults_to_shared_folder_on_cluster():
    assert storage.output_folder(
        make_stub_session("yarn", "hdfs:///scratch"), None
    ).startswith("hdfs:///scratch/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session(master, None))


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(town.SimulatedCrash), storage.scratch_tables(spark) as save:
        files = [Path(urlparse(uri).path) for uri in save(spark.range(3)).inputFiles()]
        assert files and all(file.exists() for file in files)
        town.stop()
    assert not any(file.parent.exists() for file in files)


def test_cli_extends_window_to_latest_file_and_saves_result(spark, tmp_path, out_dir):
    data_dir = town.build_input_folder(tmp_path, [trip("2027-02-01 08:00")])
    assert (
        main(
            ["monthly_trend", "--data", data_dir, "--to-latest-file", "--save", out_dir]
        )
        == 0
    )
    assert rows(spark.read.parquet(out_dir), "year_month", "trips") == [("2027-02", 1)]
