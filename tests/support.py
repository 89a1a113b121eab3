"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwake.sources.schemas import TABLES
from cellwake.sources.targets import create_local_dataframe


def table(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(spark, [_values(row, schema) for row in rows], schema)


def write_table(directory: Path, name: str, rows) -> None:
    """Write rows as the named Parquet table in a warehouse directory."""
    schema = TABLES[name]
    records = [
        dict(zip(schema.names, _values(row, schema), strict=True)) for row in rows
    ]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    pq.write_table(arrow_table, directory / f"{name}.parquet")


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(sql: str, warehouse: str) -> pa.Table:
    """Run a DuckDB query against the tables in a warehouse directory."""
    with duckdb.connect() as connection:
        for path in Path(warehouse).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, warehouse: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return _to_tuples(run_sql(sql, warehouse))


def assert_matches_sql(df: DataFrame, sql: str, warehouse: str) -> None:
    """Assert that columns, types and rows match the SQL result, allowing for float rounding."""
    actual = df.toArrow()
    expected = run_sql(sql, warehouse)
    assert expected.num_rows, "an empty result proves nothing"
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, actual.schema
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sorted_results = (
        sorted(_to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Rewritten files appear under new names."""
    return set(directory.rglob("*.parquet"))


def plan_nodes(df: DataFrame) -> list:
    """Run a query and return the operators of its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += map(children.apply, range(children.size()))
    return nodes


def sum_plan_metric(df: DataFrame, operator: str, metric: str, column: str = "") -> int:
    """Run a query and sum a metric over the matching operators that output ``column``."""
    return sum(
        node.metrics().apply(metric).value()
        for node in plan_nodes(df)
        if node.nodeName().startswith(operator)
        and f"{column}#" in node.output().toString()
    )


def count_scanned_rows(df: DataFrame, column: str = "") -> int:
    """Count the rows a query reads from Parquet after file and row group pruning."""
    return sum_plan_metric(df, "Scan parquet", "numOutputRows", column)


def record_shuffles(
    monkeypatch, target, method: str, column: str = "", argument: int = -1
) -> list[int]:
    """Patch a method to record, per call, the rows shuffled to compute ``args[argument]``."""
    original, counts = getattr(target, method), []

    def wrapper(*args, **kwargs):
        df = args[argument].select("*")
        counts.append(sum_plan_metric(df, "Exchange", "shuffleRecordsWritten", column))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, wrapper)
    return counts


class Interrupted(Exception):
    """Raised to simulate a killed job."""


def inject_failure(monkeypatch, target, method: str, on_call: int = 1) -> None:
    """Patch a method to raise ``Interrupted`` instead of running on call number ``on_call``."""
    original, calls = getattr(target, method), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == on_call:
            raise Interrupted(method)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, wrapper)


def _values(row, schema: StructType):
    return [row.get(name) for name in schema.names] if isinstance(row, dict) else row


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)], repr(row)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9)
    return ours == theirs
