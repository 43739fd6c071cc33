"""Fault injection helpers that simulate a node failure or a manual kill partway through a job."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter

from docklane.storage import paths

_CRASH_MESSAGE = "stopped for the test"


class SimulatedCrash(Exception):
    """Raised to simulate process termination."""


@contextmanager
def stop_after_write(number: int) -> Iterator[None]:
    """Raise ``SimulatedCrash`` immediately after ``number`` table or metadata file writes."""
    write_counter = count(1)

    def wrap_write(write: Callable) -> Callable:
        def write_and_count(*args, **kwargs) -> None:
            write(*args, **kwargs)
            if next(write_counter) == number:
                raise SimulatedCrash(_CRASH_MESSAGE)

        return write_and_count

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", wrap_write(DataFrameWriter.parquet))
        patch.setattr(paths, "write_note", wrap_write(paths.write_note))
        yield


def run_with_crashes(job: Callable[[], object], stride: int = 1) -> int:
    """Rerun ``job`` until it completes, crashing ``stride`` writes later each time; return the crash count."""
    for crash_count in count():
        try:
            with stop_after_write(crash_count * stride + 1):
                job()
            return crash_count
        except (SimulatedCrash, StreamingQueryException) as exc:
            assert _CRASH_MESSAGE in str(exc)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            time.sleep(1)
            raise RuntimeError("first attempt, lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)
