"""The refresh on a timer: first run after a delay, then at a fixed period.

Runs are sequential on one thread, so they never overlap; a run that
overruns its slot starts the next one immediately rather than queueing
several. A failed run is logged, leaves the previously published table in
place (publication is atomic) and does not stop later runs. Each completed
run appends its held-out RMSE to a run-log table.
"""

from __future__ import annotations

import logging
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import refresh as rr
from shelfwise.session import new_scratch_path
from shelfwise.sources.publish import read_published

log = logging.getLogger(__name__)

FIRST_DELAY_SECONDS = 5.0
PERIOD_SECONDS = 900.0


def run_on_schedule(job: Callable[[int], None], first_delay: float = FIRST_DELAY_SECONDS,
                    period: float = PERIOD_SECONDS, max_runs: int | None = None,
                    clock: Callable[[], float] = time.monotonic,
                    sleep: Callable[[float], None] = time.sleep) -> int:
    """Call ``job(run_number)`` after ``first_delay`` and then every ``period``.

    Returns the number of runs started (only finite with ``max_runs``).
    """
    runs = 0
    due = clock() + first_delay
    while max_runs is None or runs < max_runs:
        wait = due - clock()
        if wait > 0:
            sleep(wait)
        try:
            job(runs)
        except Exception:
            log.exception("scheduled run %s failed; the published table is unchanged", runs)
        runs += 1
        due = max(due + period, clock())
    return runs


def refresh_job(spark: SparkSession, tables_dir: str, publish_target: str,
                run_log: str) -> Callable[[int], None]:
    """One scheduled run: refresh over a fresh snapshot of rates, publish, log RMSE."""
    def run(number: int) -> None:
        result = rr.refresh(rr.read_rates(spark, tables_dir), publish_target=publish_target)
        (result.heldout.withColumn("run", F.lit(number))
         .withColumn("finished_at", F.current_timestamp())
         .write.mode("append").parquet(run_log))
    return run


def scheduled_refresh(spark: SparkSession, tables_dir: str, max_runs: int = 1) -> DataFrame:
    """Run the scheduled refresh (by default its first run, five seconds in)."""
    base = new_scratch_path(spark, "scheduled")
    run_on_schedule(refresh_job(spark, tables_dir, f"{base}/published", f"{base}/runs"),
                    max_runs=max_runs)
    return read_published(spark, f"{base}/published")
