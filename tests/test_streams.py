"""Streams end where their batch counterparts do, whatever the batch
sizes, and a restart from the checkpoint loses or duplicates nothing."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import day_documents as dd
from skyledger.plans import exports, maintenance, streams
from skyledger.sources.tables import day_docs, read_table
from skyledger.streaming import daily_stream, snapshot_stream
from tests.conftest import rows_of, tables

SF = "sf0.001"


def land_chunks(spark, table, order_col, folder, chunks, first=1, last=None):
    """Write the table's rows in arrival order as successive files."""
    rows = read_table(spark, tables(SF), table).withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(first, (last or chunks) + 1):
        rows.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def test_rollup_stream_restart_equals_batch(spark, scratch):
    base = os.path.join(scratch, "stream_rollup")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    land_chunks(spark, "day_docs", "landed_at", landing, 4, 1, 2)
    streams.stream_daily_rollup(spark, landing, out, ckpt)
    land_chunks(spark, "day_docs", "landed_at", landing, 4, 3, 4)
    final = rows_of(streams.stream_daily_rollup(spark, landing, out, ckpt))
    batch = rows_of(dd.daily_rollup(day_docs(spark, tables(SF))))
    assert final == batch
    # One big micro-batch gives the same table.
    other = os.path.join(scratch, "stream_rollup_one")
    one = rows_of(streams.stream_daily_rollup(spark, landing, os.path.join(other, "out"), os.path.join(other, "ckpt"), files_per_batch=10))
    assert one == batch


def test_late_days_stream_equals_merge(spark, scratch):
    base = os.path.join(scratch, "stream_late")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    land_chunks(spark, "day_docs", "landed_at", landing, 3)
    got = rows_of(streams.stream_late_days(spark, tables(SF), landing, out, ckpt))
    want = rows_of(maintenance.merged_daily(spark, tables(SF)))
    assert got == want


def test_csv_stream_equals_batch_conversion(spark, scratch):
    base = os.path.join(scratch, "stream_csv")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    land_chunks(spark, "day_docs", "landed_at", landing, 3)
    got = rows_of(streams.stream_json_to_csv(spark, landing, out, ckpt))
    want = rows_of(exports.json_to_csv_convert(spark, tables(SF), out_dir=os.path.join(base, "batch")))
    assert got == want


def test_snapshot_stream_loads_each_delivery_once(spark, scratch):
    base = os.path.join(scratch, "stream_snap")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    land_chunks(spark, "snapshots", "fetched_at", landing, 3)
    got = rows_of(streams.stream_snapshot_fanout(spark, landing, out, ckpt))
    want = rows_of(exports.snapshot_load(spark, tables(SF), out_dir=os.path.join(base, "batch")))
    assert got == want
    # Replaying a recorded micro-batch changes nothing.
    from skyledger.sinks import relational

    target = relational.ParquetTarget(spark, os.path.join(out, "weather_table"))
    snapshot_stream.fan_out_batch(spark, spark.read.parquet(landing), out, 0, target)
    assert rows_of(target.read()) == want
    archived = [d for d in os.listdir(os.path.join(out, "archive")) if d.startswith("station=")]
    assert archived


def test_a_month_rewrite_cut_short_is_repeated(spark, scratch):
    base = os.path.join(scratch, "stream_cut")
    table, quarantine, merged = (os.path.join(base, p) for p in ("daily", "quarantine", "merged"))
    docs = day_docs(spark, tables(SF))
    early, late = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    daily_stream.merge_batch(spark, early, table, quarantine, 0, merged)
    daily_stream.merge_batch(spark, late, table, quarantine, 1, merged)
    whole = rows_of(daily_stream.read_state(spark, table))
    # As if the job had stopped after it emptied a month.
    month = sorted(d for d in os.listdir(table) if d.startswith("month="))[-1]
    os.rename(os.path.join(table, month), os.path.join(base, "lost"))
    daily_stream.merge_batch(spark, late, table, quarantine, 1, merged)
    assert rows_of(daily_stream.read_state(spark, table)) == whole
