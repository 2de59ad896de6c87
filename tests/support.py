"""Helpers for building test tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from shelfwright import storage
from shelfwright.scaling import keyed
from shelfwright.schema import TABLE_SCHEMAS
from shelfwright.storage import Folder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Tables:
    """A directory of crawl tables that can be read as lists of dicts or queried with DuckDB."""

    def __init__(self, path: Path):
        self.dir = str(path)

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.dir}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table_path in Path(self.dir).glob("*.parquet"):
                if table_path.stem in TABLE_SCHEMAS:
                    connection.register(table_path.stem, pq.read_table(table_path))
            return pa.table(connection.sql(statement)).to_pylist()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of crawl table ``name``; missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(c, _ARROW_TYPES[t]) for c, t in columns])
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(path: Path, **tables: list[dict]) -> Tables:
    """Write each table as three Parquet files, distributing rows round-robin in reverse order."""
    for name, rows in tables.items():
        (path / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            part_table = make_arrow_table(name, rows[::-1][part::3])
            pq.write_table(part_table, path / f"{name}.parquet" / f"{part}.parquet")
    return Tables(path)


def deliver(
    directory: Path, table_name: str, file_index: int, rows: list[dict]
) -> None:
    """Atomically add a file to the table; a file stream reads files in ``file_index`` order."""
    staging_path = directory / f"{table_name}.parquet" / "_arriving"
    staging_path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate(spark: SparkSession, expression: Column, values: list) -> list:
    """Evaluate an expression on the ``value`` column and return the results in input order."""
    input_df = spark.createDataFrame(
        pa.table({"at": range(len(values)), "value": values})
    )
    result_df = input_df.repartition(4).select("at", expression.alias("result"))
    return [
        row["result"]
        for row in sorted(collect_rows(result_df), key=lambda row: row["at"])
    ]


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value.timestamp() if isinstance(value, datetime) else value


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, comparing only its columns."""

    def count_rows(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(_to_comparable(row[column]) for column in columns) for row in rows
        )

    columns = df.columns
    actual_counts = count_rows(collect_rows(df))
    expected_counts = count_rows(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{columns}\n{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def as_on_large_data(spark: SparkSession) -> Iterator[None]:
    """Force large-data query plans on small tables: many tasks, salted keys, no auto-broadcast."""
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf), patch.object(keyed, "ROWS_PER_SALT", 5):
        yield


def sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Sum ``metric`` over the plan's ``operator`` nodes. Collect ``df`` with AQE disabled first."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    matching_nodes = (node for node in nodes if node.nodeName() == operator)
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


def get_shuffled_tables(df: DataFrame) -> list[str]:
    """Return the names of the source tables that pass through an exchange in the query plan."""

    def visit(node, shuffled: bool) -> Iterator[str]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from visit(node.initialPlan(), shuffled)
        if node_type == "FileSourceScanExec" and shuffled:
            yield node.relation().location().rootPaths().head().getName()
        for i in range(node.children().size()):
            yield from visit(
                node.children().apply(i), shuffled or "Exchange" in node_type
            )

    return list(visit(df._jdf.queryExecution().executedPlan(), False))


def get_broadcast_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that the query plan broadcasts through the driver."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    broadcasts = (node for node in nodes if node.nodeName() == "BroadcastExchange")
    return {name for node in broadcasts for name in node.schema().fieldNames()}


@contextmanager
def stored_steps() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames that are materialized within the block."""
    materialized_dfs = []
    write_and_read = storage.write_and_read

    def spy_write_and_read(df: DataFrame, path: str) -> DataFrame:
        materialized_dfs.append(df)
        return write_and_read(df, path)

    with patch.object(storage, "write_and_read", spy_write_and_read):
        yield materialized_dfs


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(place: str) -> Iterator[None]:
    """Inject and expect a crash just before output is published to a path containing ``place``."""
    original_move_to = Folder.move_to

    def move_or_crash(folder: Folder, target: Folder) -> None:
        if place in target.path:
            raise SimulatedCrash("stopped on purpose")
        original_move_to(folder, target)

    with patch.object(Folder, "move_to", move_or_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
