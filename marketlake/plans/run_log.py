"""Log task start and end events in the run ledger."""

import time
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import functions as F

from marketlake.functions.times import to_utc
from marketlake.operators.ledger import FAILED, RUNNING, SUCCESS
from marketlake.session import run_concurrently
from marketlake.sources import tables
from marketlake.sources.lake import Lake

T = TypeVar("T")


def _log_events(lake: Lake, events: list[dict[str, object]]) -> None:
    events_df = lake.spark.createDataFrame(pa.Table.from_pylist(events)).coalesce(1)
    lake.publish(lake.stage_append(tables.TASK_EVENTS, events_df))


def run_logged(
    lake: Lake,
    as_of: datetime,
    tasks: Mapping[str, Callable[[], T]],
    log_id_prefix: str = "",
) -> dict[str, T]:
    """Run named tasks concurrently, logging a start and an end event for each in the run ledger.

    A failed task does not stop the others; failures are raised as an `ExceptionGroup` after all events are logged.
    Event times are relative to `as_of`, so a backdated run is logged under its logical date. The
    `log_id` is `log_id_prefix` followed by the Spark application ID.
    """
    started_at = to_utc(as_of)
    timer_start = time.monotonic()
    last_id = lake.read(tables.TASK_EVENTS).agg(F.max("task_id")).first()[0] or 0
    task_ids = {name: last_id + offset for offset, name in enumerate(tasks, start=1)}
    results, errors = {}, []

    def build_start_event(name: str) -> dict[str, object]:
        return {
            "task_id": task_ids[name],
            "event_type": "start",
            "event_time": started_at,
            "task_name": name,
            "log_id": log_id_prefix + lake.spark.sparkContext.applicationId,
            "status": RUNNING,
        }

    def run_task(name: str) -> dict[str, object]:
        try:
            results[name] = tasks[name]()
            outcome = {"status": SUCCESS, "message": None}
        except Exception as error:
            errors.append(error)
            outcome = {"status": FAILED, "message": f"{type(error).__name__}: {error}"}
        ended_at = started_at + timedelta(seconds=time.monotonic() - timer_start)
        return {
            "task_id": task_ids[name],
            "event_type": "end",
            "event_time": ended_at,
            **outcome,
        }

    _log_events(lake, [build_start_event(name) for name in tasks])
    _log_events(
        lake, run_concurrently(lake.spark, *(partial(run_task, name) for name in tasks))
    )
    if errors:
        raise ExceptionGroup(
            f"failed: {', '.join(sorted(tasks.keys() - results))}", errors
        )
    return results
