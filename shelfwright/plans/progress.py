"""Crawl progress tracking with exactly-once updates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.lines import parse_lines
from shelfwright.operators.worklists import parse_list_entries
from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.sources.lists import read_list, read_list_lines
from shelfwright.sources.run_folder import RunFolder
from shelfwright.sources.tables import empty_table, read_table
from shelfwright.sources.worker_files import read_worker_files
from shelfwright.storage import Folder


def read_done_entries(
    spark: SparkSession, data_dir: str, *list_kinds: str
) -> DataFrame:
    """Read archived list entries of the given kinds; the result is empty if there is no archive."""
    lines = read_table(spark, data_dir, "checkpoint_lines", missing_ok=True)
    return parse_list_entries(lines.filter(lines.list_kind.isin(*list_kinds)))


def _read_crawler_entries(done_list: Folder) -> DataFrame:
    """Read only the list entries written by a crawler.

    Entries published by passes are lossy copies for the crawler, missing any characters that CP932
    cannot encode. The passes' own tables are the source of truth for their progress.
    """
    lines = read_list_lines(done_list)
    is_pass_copy = lines.line_id.file.rlike(
        r"/done_\w+/(?:pass|narrowing|completion)-\d+/"
    )
    return parse_list_entries(lines.filter(~is_pass_copy)).select("entry")


class Progress(NamedTuple):
    """The crawl's progress lists, each with a single ``entry`` column."""

    todo_urls: DataFrame
    done_urls: DataFrame
    done_makers: DataFrame
    written_jans: DataFrame

    @classmethod
    def of_tables(cls, spark: SparkSession, data_dir: str) -> "Progress":
        """Load archived progress from the crawl tables, treating missing tables as empty."""
        search_urls = repartition_if_needed(
            read_table(spark, data_dir, "search_urls", missing_ok=True), "url"
        )
        lines = repartition_if_needed(
            read_table(spark, data_dir, "worker_lines", missing_ok=True), "line"
        )
        return cls(
            search_urls.selectExpr("url AS entry"),
            read_done_entries(spark, data_dir, "done_urls").select("entry"),
            read_done_entries(spark, data_dir, "done_makers").select("entry"),
            parse_lines(lines).selectExpr("jan AS entry"),
        )

    @classmethod
    def of_run(cls, run: RunFolder, inherited: "Progress | None" = None) -> "Progress":
        """Load progress from a run's files and union it with any ``inherited`` progress."""
        progress = cls(
            read_list(run.todo_urls).select("entry"),
            _read_crawler_entries(run.done_urls)
            .union(Passes.of_harvest(run).read_published("finished", "url string"))
            .union(Passes.of_narrowing(run).read_published("finished", "url string")),
            _read_crawler_entries(run.done_makers)
            .union(Passes.of_discovery(run).read_published("makers", "maker string"))
            .union(Passes.of_completion(run).read_published("makers", "maker string")),
            parse_lines(read_worker_files(run.output)).selectExpr("jan AS entry"),
        )
        return (
            cls(
                *(
                    df.union(inherited_df)
                    for df, inherited_df in zip(progress, inherited)
                )
            )
            if inherited
            else progress
        )

    def restarted(self) -> "Progress":
        """Return a copy that keeps the to-do URLs and clears all other lists."""
        empty_df = self.todo_urls.limit(0)
        return Progress(
            self.todo_urls,
            done_urls=empty_df,
            done_makers=empty_df,
            written_jans=empty_df,
        )


class Passes:
    """Manage a job's passes so that results are appended and inputs marked done exactly once.

    A pass first stages all its output tables atomically. Only then is the output published under
    the pass's name, with ``done_list`` written last as the commit marker.
    """

    def __init__(self, folder: Folder, done_list: Folder, prefix: str = "pass-"):
        self.folder = folder
        self.done_list = done_list
        self.prefix = prefix

    @classmethod
    def of_discovery(cls, run: RunFolder) -> "Passes":
        return cls(run.current / "discovery", run.done_makers)

    @classmethod
    def of_harvest(cls, run: RunFolder) -> "Passes":
        return cls(run.current / "harvest", run.done_urls)

    @classmethod
    def of_narrowing(cls, run: RunFolder) -> "Passes":
        return cls(run.current / "narrowing", run.done_urls, "narrowing-")

    @classmethod
    def of_completion(cls, run: RunFolder) -> "Passes":
        return cls(run.current / "completion", run.done_makers, "completion-")

    @classmethod
    def of_delta(cls, run: RunFolder) -> "Passes":
        return cls(run.current / "delta", run.next_todo_urls, "delta-")

    def run(
        self, stage_pass: Callable[[str], None], publish_pass: Callable[[str], None]
    ) -> str:
        """Recover any interrupted passes from their staged tables, then run a new pass.

        ``stage_pass(path)`` writes the pass's tables and ``publish_pass(pass_name)`` publishes
        them. Returns the name of the new pass.
        """
        staged_passes = self.folder.names(self.prefix)
        for pass_name in sorted(
            set(staged_passes) - set(self.done_list.names(self.prefix))
        ):
            publish_pass(pass_name)
        pass_name = f"{self.prefix}{len(staged_passes) + 1:06d}"
        self.folder.publish(pass_name, stage_pass)
        publish_pass(pass_name)
        return pass_name

    def read(self, table: str, schema: str, pass_name: str | None = None) -> DataFrame:
        """Read a table from the given pass, or from all passes if ``pass_name`` is omitted."""
        return self._read(
            table, schema, [pass_name] if pass_name else self.folder.names(self.prefix)
        )

    def read_published(self, table: str, schema: str) -> DataFrame:
        """Read a table from all passes that have marked their inputs done."""
        return self._read(table, schema, self.done_list.names(self.prefix))

    def _read(self, table: str, schema: str, pass_names: list[str]) -> DataFrame:
        if not pass_names:
            return empty_table(self.folder.spark, schema)
        paths = ((self.folder / pass_name / table).path for pass_name in pass_names)
        return self.folder.spark.read.schema(schema).parquet(*paths)
