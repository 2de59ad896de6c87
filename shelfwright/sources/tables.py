"""Parquet I/O for crawl input tables and versioned, full-refresh result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.schema import TABLE_SCHEMAS
from shelfwright.storage import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the crawl table ``name``."""
    return f"{data_dir}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser recognises as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read a crawl table with its declared schema; with ``missing_ok``, a missing one is empty."""
    path = table_path(data_dir, name)
    if missing_ok and not Folder(spark, path).exists():
        return empty_table(spark, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_pages(
    spark: SparkSession, data_dir: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read the fetched result pages, repartitioning for HTML extraction if needed."""
    pages_df = read_table(spark, data_dir, "result_pages", missing_ok=missing_ok)
    return repartition_if_needed(pages_df, "page_id")


class VersionedTable:
    """A table that is replaced by publishing a complete new version alongside the old ones.

    A job can therefore read the table while replacing it, and a failed write leaves it unchanged.
    """

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.folder.latest_version() is not None

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        latest = self.folder.latest_version()
        if latest is None:
            return empty_table(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(latest.path)

    def replace(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Publish ``df`` as a complete new version and read it back."""
        self.folder.publish_version(df.write.partitionBy(*partition_by).parquet)
        return self.read()


def save_table(df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new version of the table in ``folder`` and read it back."""
    return VersionedTable(folder, df.schema).replace(df, *partition_by)
