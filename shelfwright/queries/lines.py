"""Queries over worker output lines and the checkpoint lists used to resume an interrupted run."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators import line_repair, lines, worklists
from shelfwright.plans.progress import read_done_entries
from shelfwright.queries.common import output_folder, read_records
from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.sources.lists import find_unencodable_makers, write_maker_list
from shelfwright.sources.tables import read_table, save_table
from shelfwright.storage import materialize

logger = logging.getLogger(__name__)


def lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a record, rejoining amounts split on thousands separators."""
    return lines.parse_lines(read_table(spark, data_dir, "worker_lines"))


def lines_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable lines with a reason; the saved table also keeps their raw bytes."""
    rejected_df = lines.find_rejected_lines(read_table(spark, data_dir, "worker_lines"))
    saved_df = save_table(
        rejected_df, output_folder(spark, output_dir, "lines_quarantine")
    )
    return saved_df.select(
        "line_id", "process_no", "reason", "field_count", "line_text"
    )


def lines_suspect_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed lines whose list price and cost may have been rejoined incorrectly."""
    return lines.find_suspect_amounts(read_table(spark, data_dir, "worker_lines"))


def line_format_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that the workers' text format would drop or alter before export."""
    return lines.find_round_trip_losses(read_table(spark, data_dir, "raw_records"))


def lines_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the most likely fields of worker lines (role 'file') and labelled lines ('test').

    Repaired worker lines are saved to ``records``. Labelled lines are built from known records
    and repaired the same way, and their exact-match rates are saved to ``accuracy``.
    """
    output = output_folder(spark, output_dir, "lines_repair")
    raw_df = repartition_if_needed(
        read_table(spark, data_dir, "worker_lines"), "line_id"
    )
    labelled_df = line_repair.build_labelled_lines(
        repartition_if_needed(read_records(spark, data_dir), "ingest_seq")
    )
    test_lines_df = labelled_df.selectExpr(
        "'test' AS role", "ingest_seq AS source_id", "line_text", "truth"
    )
    file_lines_df = lines.decode_lines(raw_df).selectExpr(
        "'file'", "line_id", "line_text", "NULL"
    )
    all_lines_df = test_lines_df.union(file_lines_df)
    model = line_repair.fit_line_model(all_lines_df)
    repaired_df = materialize(
        line_repair.repair_lines(all_lines_df, model).drop("line_text")
    )
    records_df = repaired_df.filter("role = 'file'").drop("role", "truth")
    save_table(records_df.withColumnRenamed("source_id", "line_id"), output / "records")
    for row in save_table(
        line_repair.repair_accuracy(repaired_df), output / "accuracy"
    ).collect():
        logger.info(
            "%s: %d of %d lines restored", row.comma_in, row.restored, row.lines
        )
    return repaired_df.drop("truth")


def checkpoint_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries in the workers' checkpoint lists of completed makers and URLs."""
    entries_df = read_done_entries(spark, data_dir, "done_makers", "done_urls")
    return entries_df.select("line_id", "field_no", "process_no", "list_kind", "entry")


def saved_maker_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the makers in each worker's saved list, with their positions."""
    saved_df = read_table(spark, data_dir, "checkpoint_lines").filter(
        "list_kind = 'maker_list'"
    )
    entries_df = worklists.parse_saved_list_entries(saved_df)
    return entries_df.selectExpr("line_id", "process_no", "position", "entry AS maker")


def maker_list_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the suggested makers in first-seen order and save them as a CP932 list.

    Names that cannot be encoded in CP932 are reported in the ``altered`` table.
    """
    output = output_folder(spark, output_dir, "maker_list_build")
    suggestions_df = read_table(spark, data_dir, "maker_suggestions")
    makers_df = save_table(
        worklists.build_maker_list(suggestions_df), output / "makers"
    )
    (output / "list").publish_version(lambda dest: write_maker_list(makers_df, dest))
    if unencodable_count := save_table(
        find_unencodable_makers(makers_df), output / "altered"
    ).count():
        logger.warning("%d makers lose characters in the saved list", unencodable_count)
    return makers_df


def resume_makers(
    spark: SparkSession,
    data_dir: str,
    workers: int = worklists.DEFAULT_WORKERS,
    resume: bool = True,
) -> DataFrame:
    """Return each worker's pending makers, or all its assigned makers if ``resume`` is false."""
    makers_df = worklists.build_maker_list(
        read_table(spark, data_dir, "maker_suggestions")
    )
    assigned_df = worklists.assign_workers_by_range(
        makers_df.drop("typed_kana"), workers
    )
    done_df = read_done_entries(spark, data_dir, "done_makers")
    return worklists.skip_done(assigned_df, "maker", done_df, resume=resume)


def resume_urls(spark: SparkSession, data_dir: str, resume: bool = True) -> DataFrame:
    """Return the usable worklist URLs still pending, or all usable URLs if ``resume`` is false."""
    usable_df = worklists.filter_usable_urls(read_table(spark, data_dir, "search_urls"))
    done_df = read_done_entries(spark, data_dir, "done_urls")
    pending_df = worklists.skip_done(usable_df, "url", done_df, resume=resume)
    return pending_df.select("url", "url_id", "process_no")
