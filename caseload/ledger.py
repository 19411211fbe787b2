"""Persistent tracking of job runs and completed steps, so interrupted jobs can resume."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import SparkSession

from caseload import storage

Input = TypeVar("Input")

_COMPLETION_MARKER = "_CLOSED"


class JobRun:
    """The current run of a job. Resumes the last run if it is incomplete, or starts a new one.

    Each completed step writes a marker file to `folder/<run number>/`. A job can be interrupted
    between a step and its marker, so steps must be idempotent. Concurrent runs must not share a
    folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        last_run = max(map(int, storage.list_child_names(spark, folder)), default=0)
        resume = last_run > 0 and not storage.exists(
            spark, f"{folder}/{last_run}/{_COMPLETION_MARKER}"
        )
        self.number = last_run if resume else last_run + 1
        self._folder = f"{folder}/{self.number}"

    def rest_of(self, run_inputs: Sequence[Input]) -> Sequence[Input]:
        """Return the inputs for this run and later ones, or just the last input if none remain.

        `run_inputs` holds one input per run, starting at run 1. On restart, completed runs are
        skipped and an incomplete run is retried with its original input.
        """
        return run_inputs[self.number - 1 :] or run_inputs[-1:]

    def has_finished(self, step: str) -> bool:
        return storage.exists(self._spark, f"{self._folder}/{step}")

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Call `action` unless this run has already completed `step`."""
        if not self.has_finished(step):
            action()
            storage.touch(self._spark, f"{self._folder}/{step}")

    def close(self) -> None:
        storage.touch(self._spark, f"{self._folder}/{_COMPLETION_MARKER}")
