"""Exports of the daily table and their clean-up: CSV cell normalisation,
strict and lenient typing of exported rows, document-to-CSV conversion
and the flattening of current-conditions snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import cells
from skyledger.functions.dates import compact_text
from skyledger.functions.documents import rejection_reason
from skyledger.schemas import FLOAT_MEASURES, INT_MEASURES, LABEL_MEASURES, MEASURE_NAMES

CELL_COLUMNS = ["date", *MEASURE_NAMES]
# The typed columns in the order a strict typing checks them.
STRICT_ORDER = ["date", "temperature", "wind_direction", "feels_like"] + [
    m for m in MEASURE_NAMES if m in FLOAT_MEASURES
]


def normalize_export_cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        "line_no", "station_id", *[cells.normalize_cell(F.col(c)).alias(c) for c in CELL_COLUMNS]
    )


def _strict_parts(c: str) -> tuple[Column, Column]:
    col = F.col(c)
    if c == "date":
        return cells.strict_date(col)
    if c in INT_MEASURES:
        return cells.strict_int(col)
    return cells.strict_double(col)


def strict_typing(rows: DataFrame) -> DataFrame:
    """Typed values plus ``failed_column``: NULL when every cell types,
    else the first failing column."""
    parts = {c: _strict_parts(c) for c in STRICT_ORDER}
    failed = F.lit(None).cast("string")
    for c in reversed(STRICT_ORDER):
        failed = F.when(~parts[c][1], F.lit(c)).otherwise(failed)
    typed = []
    for m in ["date", *MEASURE_NAMES]:
        if m in LABEL_MEASURES:
            typed.append(F.col(m))
        elif m == "temperature":
            typed.append(parts[m][0].cast("double").alias(m))
        else:
            typed.append(parts[m][0].alias(m))
    return rows.select("line_no", "station_id", *typed, failed.alias("failed_column"), F.col("date").alias("_date_text"))


def lenient_typing(rows: DataFrame) -> DataFrame:
    out = []
    for m in MEASURE_NAMES:
        c = F.col(m)
        if m in LABEL_MEASURES:
            out.append(cells.lenient_label(c).alias(m))
        elif m in INT_MEASURES:
            out.append(cells.lenient_int(c).alias(m))
        else:
            out.append(cells.lenient_double(c).alias(m))
    date = F.date_format(cells.strict_date(F.col("date"))[0], "yyyy-MM-dd")
    return rows.select("line_no", "station_id", date.alias("date"), *out)


def date_cell(day: Column) -> Column:
    """The export text of a day."""
    return cells.normalize_cell(compact_text(day))


def export_cells(view: DataFrame) -> DataFrame:
    """The daily view as export text: date ``yyyyMMdd``, floats as their
    shortest 32-bit text, NULL as empty, then every cell normalised."""
    raw = []
    for m in MEASURE_NAMES:
        c = F.col(m)
        text = cells.shortest_text(c, "float") if m in FLOAT_MEASURES else c.cast("string")
        raw.append(F.coalesce(text, F.lit("")).alias(m))
    staged = view.select("station_id", F.col("date").alias("_day"), compact_text(F.col("date")).alias("date"), *raw)
    return staged.select(
        "station_id", "_day", *[cells.normalize_cell(F.col(c)).alias(c) for c in CELL_COLUMNS]
    )


def nonnumeric_quoted_line(cols: list[str]) -> Column:
    """One CSV line; cells that are integers or floats stay bare, every
    other cell (empty included) is quoted."""
    numeric = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
    parts = [F.when(F.col(c).rlike(numeric), F.col(c)).otherwise(cells.csv_quote(F.col(c))) for c in cols]
    return F.concat_ws(",", *parts)


def export_lines(view: DataFrame) -> DataFrame:
    """The daily view as CSV lines (column ``value``) in date order.

    The rows are sorted before their cells are written out: a sort works its
    input out twice, first to find the borders of its ranges."""
    rows = export_cells(view.orderBy("date", "station_id"))
    return rows.select(nonnumeric_quoted_line(["station_id", *CELL_COLUMNS]).alias("value"))


def lacking(view: DataFrame, held: DataFrame) -> DataFrame:
    """The rows of the daily view whose station-day an export (``station_id``,
    ``date`` as text) does not hold."""
    days = held.select("station_id", F.col("date").alias("_cell"))
    return view.withColumn("_cell", date_cell(F.col("date"))).join(days, ["station_id", "_cell"], "left_anti").drop("_cell")


# --- landed documents to CSV -------------------------------------------------

RECORD_MAPS = T.StructType([T.StructField("observations", T.ArrayType(T.MapType(T.StringType(), T.StringType())))])


#: The next number of a JSON text, with what lies before it; strings are
#: stepped over.
NEXT_NUMBER = r'\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def csv_path_of(path: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(path, r"^raw/", "csv/"), r"\.json$", ".csv")


def checked_landings(docs: DataFrame) -> DataFrame:
    """Per-landing metadata with the rejection reason; no body."""
    return docs.select(
        "doc_id", "station_id", "req_date", "path", "landed_at", rejection_reason(F.col("body")).alias("reason")
    )


def latest_valid_per_path(checked: DataFrame) -> DataFrame:
    """``doc_id`` and ``landed_at`` of each path's latest valid landing,
    chosen from metadata (validity is part of the window order, so the
    check is not pushed into the scan a second time)."""
    valid = F.col("reason").isNull()
    w = Window.partitionBy("path").orderBy(valid.desc(), F.col("landed_at").desc(), F.col("doc_id").desc())
    return (
        checked.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .where(valid)
        .select("path", "doc_id", "landed_at")
    )


def _unmarked(cell: Column) -> Column:
    """A value without number marks.  Arrays and objects are JSON text, in
    which the numbers lose their quotes with the mark."""
    nested = F.regexp_replace(cell, r'"\\u0001([^"]*)"', "$1")
    return F.when(cell.startswith("\x01"), F.substring(cell, 2, 2**31 - 1)).when(cell.rlike(r"^[\[{]"), nested).otherwise(cell)


def csv_rows_of(current: DataFrame) -> DataFrame:
    """One row per record of the given landings (``path``, ``doc_id``,
    ``body``): the header (first record's keys in text order) and the cells
    aligned to it."""
    header = F.json_object_keys(F.get_json_object(F.col("body"), "$.observations[0]"))
    # Numbers become marked strings first, so that their digits stay as written.
    as_written = F.regexp_replace("body", NEXT_NUMBER, r'$1"\\u0001$2"')
    records = F.from_json(as_written, RECORD_MAPS).getField("observations")
    # Header and records are worked out before the records become rows, once
    # per document; each cell is looked up once, then unmarked.
    parsed = current.select(
        csv_path_of(F.col("path")).alias("csv_path"), "doc_id", header.alias("header"), records.alias("_records")
    )
    # The outer form, as the plain one tests the records beforehand, which
    # would parse each document a second time.
    staged = parsed.select("csv_path", "doc_id", "header", F.posexplode_outer("_records").alias("row_no", "_m"))
    staged = staged.where(F.col("row_no").isNotNull())
    found = F.transform(F.col("header"), lambda k: F.coalesce(F.try_element_at(F.col("_m"), k), F.lit("")))
    cells_ = F.transform(found, _unmarked)
    return staged.select(
        "csv_path", F.col("row_no").cast("int").alias("row_no"), "doc_id", "header", cells_.alias("cells")
    )


def document_csv_rows(docs: DataFrame) -> DataFrame:
    """CSV rows of each path's latest valid landing.  The choice is made on
    metadata; only the chosen bodies are joined back and converted."""
    chosen = latest_valid_per_path(checked_landings(docs)).select("doc_id")
    return csv_rows_of(docs.join(chosen, "doc_id", "left_semi"))


def csv_lines(rows: DataFrame) -> DataFrame:
    """Header line (line_no -1) and data lines of every CSV file."""
    def quote_all(arr: Column) -> Column:
        return F.array_join(F.transform(arr, cells.csv_minimal), ",")

    data = rows.select("csv_path", F.col("row_no").alias("line_no"), quote_all(F.col("cells")).alias("line"))
    heads = rows.where(F.col("row_no") == 0).select(
        "csv_path", F.lit(-1).alias("line_no"), quote_all(F.col("header")).alias("line")
    )
    return heads.unionByName(data)


# --- current-conditions snapshots ----------------------------------------------

CURRENT_FIELDS = [
    ("dt", "bigint"),
    ("sunrise", "bigint"),
    ("sunset", "bigint"),
    ("temp", "decimal(7,2)"),
    ("feels_like", "decimal(7,2)"),
    ("pressure", "int"),
    ("humidity", "int"),
    ("dew_point", "decimal(7,2)"),
    ("uvi", "decimal(7,2)"),
    ("clouds", "int"),
    ("visibility", "int"),
    ("wind_speed", "decimal(7,2)"),
    ("wind_deg", "decimal(7,2)"),
    ("wind_gust", "decimal(7,2)"),
]
WEATHER_FIELDS = [("id", "int"), ("main", "string"), ("description", "string"), ("icon", "string")]


def flatten_snapshots(snaps: DataFrame) -> DataFrame:
    """One flattened row per delivery (rows sharing ``file_key`` are one
    delivery) whose ``current`` block is present."""
    cur = F.col("current")
    first = F.get(cur.getField("weather"), 0)
    cols = [
        "file_key",
        "station_id",
        F.col("lat").cast("decimal(9,4)").alias("lat"),
        F.col("lon").cast("decimal(9,4)").alias("lon"),
        "timezone",
        F.col("timezone_offset").cast("int").alias("timezone_offset"),
    ]
    cols += [cur.getField(f).cast(t).alias(f"current_{f}") for f, t in CURRENT_FIELDS]
    cols += [first.getField(f).cast(t).alias(f"current_weather_0_{f}") for f, t in WEATHER_FIELDS]
    return snaps.where(cur.isNotNull()).dropDuplicates(["file_key"]).select(*cols)
