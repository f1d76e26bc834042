"""Run-time parameters shared by the jobs.

Every job takes ``as_of`` explicitly.  When a caller leaves it out, the
value comes from the session setting ``spark.skyledger.asOf`` and, if
that is unset, from :data:`DEFAULT_AS_OF`, the reporting day the bundled
dashboards were built for.  Pinning the day keeps reruns reproducible;
set the session value (or pass ``as_of``) to report on another day.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

# Reporting day of the bundled dashboards and the first day of the
# completeness calendar used by the gap finder.
DEFAULT_AS_OF = "2025-06-30"
DEFAULT_GAP_START = "2025-01-01"

AS_OF_CONF = "spark.skyledger.asOf"
GAP_START_CONF = "spark.skyledger.gapStart"
OUTPUT_CONF = "spark.skyledger.outputDir"


def _to_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return _dt.datetime.strptime(text, "%Y%m%d").date()
    return _dt.date.fromisoformat(text)


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.date:
    """The reporting day: argument, then session setting, then default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    return _to_date(as_of)


def resolve_gap_start(spark: SparkSession, start=None) -> _dt.date:
    if start is None:
        start = spark.conf.get(GAP_START_CONF, None) or DEFAULT_GAP_START
    return _to_date(start)


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.skyledger.outputDir``, else the
    session's warehouse directory (shared storage on a cluster)."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the output root."""
    path = os.path.join(output_root(spark), "skyledger-runs", job, f"run-{uuid.uuid4().hex}")
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session has none (local runs and tests) one is set under the
    output root so that lineage cuts and stream checkpoints still land on
    the same storage as the outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        if not current:
            current = os.path.join(output_root(spark), "skyledger-checkpoints")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")
