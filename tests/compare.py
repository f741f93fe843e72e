"""Helpers for comparing job output with reference SQL run on DuckDB."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flagfall.statements import expand_statements
from tests.town import SCHEMAS


def run_query(
    data_dir: str | Path, sql: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> pa.Table:
    """Run ``sql`` on the tables in ``data_dir``, expanding each ``$name`` to the library's SQL statement of that name."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            # Create a table rather than a view, or DuckDB would rely on Parquet statistics, which ignore NaN.
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(name)
        return connection.sql(expand_statements(sql)).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, selected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Floats have a tolerance, but null and NaN must match exactly."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual = _sort_table(actual)
        expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_cols}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
