"""Incremental file discovery for a landing folder, so that each run reads only the files not yet loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.sources.listing import FILE_KEY, list_files
from tillgrid.sources.store import Progress, StoredTable

RUN = "run"


@dataclass(frozen=True)
class FileArrivals:
    """The full ``listing`` of a landing folder and the subset that is ``due`` to be loaded.

    If files were only added since the last run, ``only_grown`` is true and ``due`` holds just the new files.
    If any file was modified or deleted, ``due`` holds all files.
    """

    listing: DataFrame
    due: DataFrame
    only_grown: bool
    ledger: StoredTable
    run: Progress

    def admit(self) -> Progress:
        """Write the listing to the ledger. It takes effect once the table commits with the returned progress marker."""
        # Runs alternate between two slots, so the last committed listing survives a failure in the next run.
        slot = self.run.position % 2
        self.ledger.replace(
            [slot], self.listing.withColumn("slot", F.lit(slot)).hint("rebalance")
        )
        return self.run


def find_arrivals(
    landing_path: str, table: StoredTable, ledger_path: str
) -> FileArrivals:
    """Compare ``landing_path`` with the files loaded into ``table`` by path, size and mtime, without opening them."""
    ledger = StoredTable(table.spark, ledger_path, "slot")
    last_run = table.position(RUN) or 0
    listing = list_files(table.spark, landing_path)
    run = Progress(RUN, last_run + 1)
    if (
        last_run
        and (loaded_files := ledger.read([last_run % 2]))
        .join(listing, FILE_KEY, "left_anti")
        .isEmpty()
    ):
        return FileArrivals(
            listing,
            listing.join(loaded_files, FILE_KEY, "left_anti"),
            True,
            ledger,
            run,
        )
    return FileArrivals(listing, listing, False, ledger, run)
