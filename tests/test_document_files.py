"""Outputs of one file per document: where each text lies, and what a later
write leaves in place."""

from __future__ import annotations

import csv
import os

from skyledger.operators import exports
from skyledger.plans import cycle, ingest, streams
from skyledger.plans import exports as plan_exports
from skyledger.plans.exports import json_to_csv_convert, snapshot_load
from skyledger.sinks import relational
from skyledger.sinks.documents import write_documents
from skyledger.sources.tables import day_docs, snapshots
from skyledger.streaming import snapshot_stream
from tests.conftest import tables

SF = "sf0.001"


def files_below(folder):
    """All files, hidden ones too, as paths relative to the folder."""
    return sorted(os.path.relpath(os.path.join(at, f), folder) for at, _, names in os.walk(folder) for f in names)


def test_each_document_replaces_only_its_own_file(spark, scratch):
    path = os.path.join(scratch, "document_files")
    columns = "station string, file string, value string"
    first = [("A", "x:1%.csv", "old"), ("B", "../y=[2].csv", "two\nlines"), (None, "z", "no station")]
    write_documents(spark.createDataFrame(first, columns), path, ["station", "file"])
    write_documents(spark.createDataFrame([("A", "x:1%.csv", "new")], columns), path, ["station", "file"])
    assert len(files_below(path)) == 3
    held = spark.read.text(path, wholetext=True).select("station", "file", "value").collect()
    want = {("A", "x:1%.csv", "new\n"), ("B", "../y=[2].csv", "two\nlines\n"), (None, "z", "no station\n")}
    assert {tuple(r) for r in held} == want


def test_landing_writes_one_file_for_each_station_day(spark, scratch):
    out = os.path.join(scratch, "document_files_landing")
    for _ in range(2):
        kept = ingest.land_day_documents(spark, tables(SF), out_dir=out).collect()
    want = {f"date={r.date:%Y%m%d}/station_id={r.station_id}/part-0.txt" for r in kept}
    assert set(files_below(os.path.join(out, "raw"))) == want


def test_daily_cycle_lands_one_file_for_each_station_day(spark, scratch):
    out = os.path.join(scratch, "document_files_cycle")
    table = cycle.daily_refresh(spark, tables(SF), out_dir=out)
    want = {
        f"date={r.date:%Y%m%d}/station_id={r.station_id}/part-0.txt" for r in table.where("origin = 'rollup'").collect()
    }
    assert set(files_below(os.path.join(out, "landing", "raw"))) == want


def test_conversion_parses_each_document_once(spark):
    rows = exports.csv_rows_of(day_docs(spark, tables(SF)))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate posexplode")
    assert below.count("observations[0]") == 1 and below.count("from_json(") == 1
    assert "observations[0]" not in above and "from_json(" not in above


def test_conversion_writes_one_headered_file_for_each_path(spark, scratch):
    out = os.path.join(scratch, "document_files_csv")
    rows = json_to_csv_convert(spark, tables(SF), out_dir=out)
    lengths = {r.csv_path: r["count"] for r in rows.groupBy("csv_path").count().collect()}
    want = {p.replace("csv/", "", 1).replace("/", "/file=") + "/part-0.txt" for p in lengths}
    assert set(files_below(os.path.join(out, "csv"))) == want
    path, length = next(iter(lengths.items()))
    station, name = path.split("/")[1:]
    with open(os.path.join(out, "csv", station, f"file={name}", "part-0.txt"), newline="") as file:
        lines = list(csv.reader(file))
    first = rows.where(rows.csv_path == path).orderBy("row_no").collect()
    assert lines == [first[0].header, *[r.cells for r in first]] and len(lines) == length + 1


def test_archive_holds_one_file_for_each_delivery(spark, scratch):
    out = os.path.join(scratch, "document_files_archive")
    for _ in range(2):
        snapshot_load(spark, tables(SF), out_dir=out)
    keys = {r.file_key for r in snapshots(spark, tables(SF)).select("file_key").collect()}
    want = {k.replace("hourly/", "", 1).replace("/", "/file=") + "/part-0.txt" for k in keys}
    assert set(files_below(os.path.join(out, "archive"))) == want


def test_snapshot_stream_archives_one_file_for_each_delivery(spark, scratch):
    base = os.path.join(scratch, "document_files_fanout")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    rows = snapshots(spark, tables(SF))
    rows.repartition(3).write.parquet(landing)
    streams.stream_snapshot_fanout(spark, landing, out, os.path.join(base, "checkpoint"))
    assert len(files_below(os.path.join(out, "archive"))) == rows.select("file_key").distinct().count()


def test_all_cores_archive_the_small_deliveries_of_a_batch(spark, scratch, monkeypatch):
    parts = []

    def write(df, path, by):
        parts.append(df.rdd.getNumPartitions())
        write_documents(df, path, by)

    monkeypatch.setattr(plan_exports, "write_documents", write)
    out = os.path.join(scratch, "document_files_cores")
    target = relational.ParquetTarget(spark, os.path.join(out, "table"))
    snapshot_stream.fan_out_batch(spark, snapshots(spark, tables(SF)), out, 7, target)
    assert parts == [spark.sparkContext.defaultParallelism]
    # The batch is recorded, so a replay writes nothing.
    snapshot_stream.fan_out_batch(spark, snapshots(spark, tables(SF)), out, 7, target)
    assert len(parts) == 1 and os.listdir(os.path.join(out, "batches")) == ["batch_id=7"]


def test_csv_stream_keeps_its_rows_in_few_files(spark, scratch):
    base = os.path.join(scratch, "document_files_stream")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    day_docs(spark, tables(SF)).repartitionByRange(2, "landed_at").write.parquet(landing)
    rows = streams.stream_json_to_csv(spark, landing, out, os.path.join(base, "checkpoint"))
    assert not [d for d in os.listdir(os.path.join(out, "rows")) if os.path.isdir(os.path.join(out, "rows", d))]
    assert len(files_below(os.path.join(out, "csv"))) == rows.select("csv_path").distinct().count()
