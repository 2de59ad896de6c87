"""Helpers for building small test corpora. All text is synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import Tables, collect_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Extra columns whose names collide with the operators' internal or output columns, or need quoting.
CONFLICTING_COLUMNS = (
    "words",
    "doc",
    "label",
    "block",
    "size",
    "Score",
    "count",
    "_aside0",
    "a.b`c",
)

_SYLLABLES = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiou"]
COMMON_WORDS = "the of and to a in is that it for was on".split()


def generate_words(
    seed: int, length: int, common: list[str] = COMMON_WORDS
) -> list[str]:
    """Generate synthetic words, drawing about a third of them from ``common``."""
    rng = Random(seed)
    weights = [1 / rank for rank in range(1, len(common) + 1)]
    return [
        (
            rng.choices(common, weights)[0]
            if common and rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(length)
    ]


def joined(*parts: list[str] | str) -> str:
    return " ".join(part if isinstance(part, str) else " ".join(part) for part in parts)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS``. Rows may omit trailing columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    extra_columns = (
        f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in collect_rows(df)}


def assert_passed_through(rows: list[dict], *replaced_columns: str) -> None:
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_columns
    ]
    assert rows and all(
        row[name] == "mine" for row in rows for name in passthrough_columns
    )


def run_duckdb_query(tables: Tables, statement: str) -> list[dict]:
    """Run a DuckDB statement against the corpus tables and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(tables.dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement)).to_pylist()
