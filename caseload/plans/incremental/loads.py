"""Replay historical updates as a sequence of batch loads, ordered by creation time."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseload.functions.calendar import timestamp_ntz_literal
from caseload.ledger import JobRun

DEFAULT_BATCH_BOUNDARIES = (datetime(2021, 3, 15),)


def split_into_batches(
    updates: DataFrame, boundaries: Sequence[datetime | str]
) -> list[DataFrame]:
    """Split updates at ascending created_date boundaries into `len(boundaries) + 1` batches."""
    created_date = col("created_date")
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch = (
            updates
            if start is None
            else updates.where(created_date >= timestamp_ntz_literal(start))
        )
        batches.append(
            batch
            if end is None
            else batch.where(created_date < timestamp_ntz_literal(end))
        )
    return batches


def load_then_merge(
    runs_folder: str,
    load: Callable[[], object],
    merge: Callable[[DataFrame], object],
    updates: DataFrame,
    boundaries: Sequence[datetime | str],
) -> None:
    """Run the initial load, then merge the updates in batches, resuming an interrupted run."""
    run = JobRun(updates.sparkSession, runs_folder)
    run.once("initial_load", load)
    for batch_number, batch in enumerate(
        split_into_batches(updates, boundaries), start=1
    ):
        run.once(f"batch_{batch_number}", partial(merge, batch))
    run.close()
