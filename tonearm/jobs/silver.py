"""Batch build of silver from a static bronze history. See `streaming.silver` for incremental loads."""

from tonearm.concurrency import run_concurrently
from tonearm.plans import silver
from tonearm.schemas import SILVER_SCHEMAS
from tonearm.session import WRITE_SETTINGS, default_settings
from tonearm.sources.tables import Bronze
from tonearm.storage.files import join


def write_snapshot(bronze: Bronze, folder: str) -> None:
    """Write the seven silver tables to `folder`. The tables must not already exist.

    Each dimension row comes from the earliest event for its key, so the snapshot is deterministic.
    Streaming dimensions instead keep the first event to arrive.
    """

    def write_table(name: str) -> None:
        silver.table(name, bronze.read).write.parquet(join(folder, name))

    with default_settings(bronze.spark, WRITE_SETTINGS):
        run_concurrently(bronze.spark, write_table, SILVER_SCHEMAS)
