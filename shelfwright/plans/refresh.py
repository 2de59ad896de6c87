"""Export jobs. Each writes an export and returns the rows read back from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwright.functions.charsets import SHIFT_JIS
from shelfwright.operators.cards import filter_on_sale, scan_pages
from shelfwright.operators.cleaning import clean_records, filter_profitable
from shelfwright.operators.dedup import POLICIES
from shelfwright.operators.delta import part_numbers, with_unknown_part
from shelfwright.operators.lines import parse_lines
from shelfwright.operators.pages import lost_sessions, with_state
from shelfwright.schema import RECORD_FIELDS
from shelfwright.shop import DEFAULT_SHOP, Shop
from shelfwright.sources.export import AMOUNT_TEXT_COLUMNS, read_export, write_export
from shelfwright.sources.run_folder import RunState
from shelfwright.sources.snapshot import replace_snapshot
from shelfwright.sources.tables import save_table
from shelfwright.sources.worker_files import (
    sort_for_write,
    read_merged_file,
    read_worker_files,
)
from shelfwright.storage import Folder, materialize


@dataclass(frozen=True)
class ExportRules:
    """Rules for building the catalogue from raw records; ``dedup`` is a key of ``dedup.POLICIES``.

    With ``in_order``, the export's part files, sorted by name, list products in arrival order.
    """

    dedup: str = "first"
    margin_test: bool = False
    reject_zero_cost: bool = False
    shop: Shop = DEFAULT_SHOP
    charset: str = SHIFT_JIS
    in_order: bool = False

    def __post_init__(self) -> None:
        if self.dedup not in POLICIES:
            raise ValueError(
                f"unknown duplicate policy {self.dedup!r}; use one of {list(POLICIES)}"
            )

    def apply(self, records: DataFrame, *order_by: str) -> DataFrame:
        """Clean records, deduplicate by JAN using ``order_by``, then apply any margin filters."""
        catalog = POLICIES[self.dedup](clean_records(records, self.shop), *order_by)
        if self.reject_zero_cost:
            catalog = catalog.filter("cost IS DISTINCT FROM 0")
        return filter_profitable(catalog) if self.margin_test else catalog

    def export(self, records: DataFrame, export_root: Folder, *order_by: str) -> Folder:
        """Apply the rules and write the dated export under ``export_root``."""
        catalog = self.apply(records, *order_by)
        if self.in_order:
            catalog = sort_for_write(catalog, *order_by)
        return write_export(catalog, export_root, charset=self.charset)

    def deliver(
        self, records: DataFrame, export_root: Folder, *order_by: str
    ) -> DataFrame:
        """Write the export with :meth:`export` and read it back."""
        return read_export(self.export(records, export_root, *order_by), self.charset)


ALL_PRODUCTS = ExportRules()
SELLABLE_ONLY = ExportRules(margin_test=True)


def refresh_catalog(
    worker_output: Folder,
    snapshot: Folder,
    export_root: Folder,
    rules: ExportRules = ALL_PRODUCTS,
) -> DataFrame:
    """Merge the files in ``worker_output``, replace the snapshot with the result and export it.

    Records are ordered by worker number, then by position in the worker's files. The snapshot
    stores both, so the export is built from it without parsing any line twice. Lines without a
    record are skipped. The run state is stored in ``export_root``, next to the ``csv`` folder.
    """
    if not worker_output.exists():
        raise FileNotFoundError(worker_output.path)
    state = RunState(export_root / "state")
    state.mark_interrupted()
    records = replace_snapshot(parse_lines(read_worker_files(worker_output)), snapshot)
    exported_rows = rules.deliver(records, export_root, "process_no", "line_id")
    state.mark_finished()
    return exported_rows


def reclean_file(
    merged_file: Folder, export_root: Folder, rules: ExportRules = SELLABLE_ONLY
) -> DataFrame:
    """Rebuild the export from one merged text file without modifying the snapshot or run state."""
    return rules.deliver(
        parse_lines(read_merged_file(merged_file)), export_root, "line_id"
    )


def export_pages(
    pages: DataFrame, export_root: Folder, rules: ExportRules = SELLABLE_ONLY
) -> DataFrame:
    """Export directly from result pages, preserving names that the text line format would split.

    Pages with a lost session are saved to the ``refetch`` table.
    """
    scanned_pages = materialize(scan_pages(with_state(pages)))
    save_table(lost_sessions(scanned_pages), export_root / "refetch")
    cards = filter_on_sale(scanned_pages).select("page_id", "card_no", *RECORD_FIELDS)
    return rules.deliver(cards, export_root, "page_id", "card_no")


def diff_exports(
    old_export: Folder,
    new_export: Folder,
    export_root: Folder,
    charset: str = SHIFT_JIS,
) -> DataFrame:
    """Export the rows of ``new_export`` whose part number is not in ``old_export``."""
    known_parts = part_numbers(read_export(old_export, charset))
    added_rows = with_unknown_part(
        read_export(new_export, charset), known_parts, spread_by="jan"
    )
    export = write_export(
        added_rows.withColumnsRenamed(AMOUNT_TEXT_COLUMNS), export_root, charset=charset
    )
    return read_export(export, charset)
