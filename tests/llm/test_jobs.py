"""Check that jobs expressible in SQL match their reference queries on DuckDB."""

import duckdb
import pytest

from flagfall.llm import jobs
from flagfall.llm.__main__ import main
from flagfall.statements import load_statement
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_line_runs,
        jobs.url_verdicts,
        jobs.repeated_passages,
        jobs.near_duplicate_groups,
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        expected = connection.sql(load_statement(job.__name__)).to_arrow_table()
    assert_tables_equal(
        job(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_cli_saves_job_output(spark, data_dir, out_dir):
    main(["url_verdicts", "--data", data_dir, "--save", out_dir])
    assert (
        spark.read.parquet(out_dir).count()
        == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    )
