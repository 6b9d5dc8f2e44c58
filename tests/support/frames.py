"""Running SQL in DuckDB, and comparing tables whatever their row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

Table = DataFrame | pa.Table | pd.DataFrame


def run_sql(sql: str, tables: str) -> pa.Table:
    """The result of SQL over a folder of tables. SQL that runs away fails instead of spilling."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(tables).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def to_pandas(table: Table) -> pd.DataFrame:
    """Any kind of table as a pandas frame."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pandas() if isinstance(table, pa.Table) else table


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """A frame's rows as sorted tuples, nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Both have the same columns in the same order, and the same rows in any order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    exact_first = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        df.sort_values(exact_first, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=tolerance
    )


def assert_matches_sql(actual: DataFrame, sql: str, tables: str) -> None:
    """A query's result has the types and rows that the SQL gives."""
    actual = actual.toArrow()
    expected = run_sql(sql, tables)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """The physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()
