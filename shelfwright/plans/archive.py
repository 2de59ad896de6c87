"""Incrementally build a history table from the archive of dated exports.

::

    load-000002/day=20240305/               daily partition; the latest load containing it is used
    load-000002/_exports/20240305-HHMM...   markers for the exports ingested by this load

A load rewrites partitions from its earliest new export onward, since only their comparisons can
change. A daily load therefore writes one partition and reads only JANs and digests from older ones.
"""

import re
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.charsets import SHIFT_JIS
from shelfwright.schema import CATALOG_FIELDS
from shelfwright.sources.export import EXPORT_SCHEMA, read_export
from shelfwright.sources.tables import empty_table
from shelfwright.storage import Folder

_HISTORY_SCHEMA = f"""export_day string, export string, {EXPORT_SCHEMA}, digest binary,
              previous_day string, change string"""
_DELIVERY_COLUMNS = ("export_day", "export", *CATALOG_FIELDS)


def _compare_with_previous(delivered: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate by day and JAN, and compare each row with the JAN's previous row in either input."""
    value_columns = [
        column for column in _DELIVERY_COLUMNS if column not in ("export_day", "jan")
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*CATALOG_FIELDS)), 256))
    daily_records = (
        delivered.groupBy("export_day", "jan")
        .agg(F.max(F.struct(*value_columns)).alias("row"))
        .select("export_day", "jan", "row.*")
        .withColumn("digest", digest)
    )
    last_seen = history.groupBy("jan").agg(
        F.expr("max(struct(export_day, digest)) AS last")
    )
    jan_window = Window.partitionBy("jan").orderBy("export_day")
    change_expr = """CASE WHEN previous_day IS NULL THEN 'first'
                     WHEN digest = previous_digest THEN 'same'
                     ELSE 'changed' END AS change"""
    return (
        daily_records.unionByName(
            last_seen.select("jan", "last.*"), allowMissingColumns=True
        )
        .withColumn("previous_day", F.lag("export_day").over(jan_window))
        .withColumn("previous_digest", F.lag("digest").over(jan_window))
        .filter("export IS NOT NULL")
        .selectExpr(*_DELIVERY_COLUMNS, "digest", "previous_day", change_expr)
    )


class ExportHistory:
    """Daily history of exported products, with change tracking."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def _loads(self) -> list[Folder]:
        return [self.folder / name for name in self.folder.names("load-")]

    def _stored(self) -> DataFrame:
        partitions = {
            day: (load / day).path
            for load in self._loads()
            for day in load.names("day=")
        }
        if not partitions:
            return empty_table(self.folder.spark, _HISTORY_SCHEMA)
        return self.folder.spark.read.schema(_HISTORY_SCHEMA).parquet(
            *partitions.values()
        )

    def read(self) -> DataFrame:
        """Return one row per ``export_day`` and JAN, with the 14 catalogue fields as exported.

        ``previous_day`` is the most recent earlier day containing the JAN, and ``change`` is
        'first', 'changed' or 'same' relative to it. If a JAN appears in several exports on the
        same day, the latest one is used.
        """
        return self._stored().drop("export", "digest")

    def load(self, archive: Folder, charset: str = SHIFT_JIS) -> DataFrame:
        """Ingest new exports from ``archive/csv/YYYYMMDD`` and return the result of :meth:`read`.

        Loads are atomic and order-independent, and never modify the archive.
        """
        loads, csv_folder = self._loads(), archive / "csv"
        loaded_exports = {
            name for load in loads for name in (load / "_exports").names()
        }
        new_exports = [
            (day, name)
            for day in filter(re.compile("[0-9]{8}").fullmatch, csv_folder.names())
            for name in (csv_folder / day).names()
            if name.endswith(".csv") and f"{day}-{name}" not in loaded_exports
        ]

        def write_load(path: str) -> None:
            history = self._stored()
            is_affected = F.col("export_day") >= min(new_exports)[0]
            # Read exports separately so that each is parsed with its own header.
            export_dfs = (
                read_export(csv_folder / day / name, charset).select(
                    F.lit(day), F.lit(name), "*"
                )
                for day, name in new_exports
            )
            delivered = reduce(
                DataFrame.union,
                export_dfs,
                history.filter(is_affected).select(*_DELIVERY_COLUMNS),
            )
            rows = _compare_with_previous(delivered, history.filter(~is_affected))
            rows.withColumn("day", F.col("export_day")).write.partitionBy(
                "day"
            ).parquet(path)
            for day, name in new_exports:
                (Folder(archive.spark, path) / "_exports" / f"{day}-{name}").create()

        if new_exports:
            self.folder.publish(f"load-{len(loads) + 1:06d}", write_load)
        return self.read()
