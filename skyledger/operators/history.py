"""Monthly historical documents: typed readings, daily condition modes and
the historical rollup.

A monthly document is ``{"observations": [{"observations": [record, ...]},
...]}`` with one outer element per day.  A day is an element holding a
non-empty record array, dated by its first record's ``date``.  When two
documents hold the same station-day, the latest-landed one wins, then the
later element.

Everything up to the choice between documents happens inside the task
that read the document: the modes are computed on the day's record array
and the numeric formulas aggregate readings that all come from one row,
so only one small summary per day is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_compact
from skyledger.functions.documents import field_value, month_check, month_days, text_of
from skyledger.schemas import HISTORY_READING_FIELDS, ROLLUP_COLUMNS

LABELS = [("wx_phrase", "forecast_desc"), ("uv_desc", "uv"), ("wdir_cardinal", "wind_direction_cardinal")]


def parseable(docs: DataFrame) -> DataFrame:
    """The documents with the ``reason`` why a body can't be read, NULL when it
    is a JSON object with an ``observations`` array, and whether it is
    ``regular`` (see :func:`month_check`)."""
    return docs.withColumn("_check", month_check(F.col("body"))).select(
        *docs.columns, "_check.reason", "_check.regular"
    )


def _days_of_body() -> Column:
    return month_days(F.col("body"), F.col("regular"))


def days(docs: DataFrame) -> DataFrame:
    """One row per outer element of every parseable document:
    ``day_seq``, its typed ``records`` array (NULL when it is not an
    array) and the day from its first record."""
    ok = parseable(docs).where(F.col("reason").isNull())
    exploded = ok.select(
        "doc_id", "station_id", "month", "landed_at", F.posexplode(_days_of_body()).alias("day_seq", "_d")
    )
    records = F.col("_d").getField("observations")
    return exploded.select(
        "doc_id",
        "station_id",
        "month",
        "landed_at",
        F.col("day_seq").cast("int").alias("day_seq"),
        records.alias("records"),
        parse_compact(text_of(F.get(records, 0).getField("date"))).alias("date"),
    )


def readings(docs: DataFrame) -> DataFrame:
    """One typed row per record of every day, with its positions."""
    d = days(docs)
    exploded = d.select(
        "doc_id", "day_seq", "station_id", "month", F.posexplode("records").alias("obs_seq", "_r")
    )
    r = F.col("_r")
    return exploded.select(
        "doc_id",
        "day_seq",
        F.col("obs_seq").cast("int").alias("obs_seq"),
        "station_id",
        "month",
        parse_compact(text_of(r.getField("date"))).alias("date"),
        F.timestamp_seconds(r.getField("valid_time_gmt").cast("bigint")).alias("observed_at"),
        *history_reading_columns(r),
    )


INT_COLUMNS = {"temperature", "wind_direction", "feels_like"}


def history_reading_columns(record: Column) -> list[Column]:
    """Typed reading columns; integer columns read any JSON number."""
    cols = []
    for raw, col, t in HISTORY_READING_FIELDS:
        value = field_value(record, raw, t)
        cols.append((value.try_cast("int") if col in INT_COLUMNS else value).alias(col))
    return cols


def _texts(records: Column, raw: str) -> Column:
    return F.transform(records, lambda r: text_of(r.getField(raw)))


def array_mode(values: Column) -> Column:
    """Most frequent element of an array, NULL counting as a value; ties
    go to NULL, then to the smallest text."""
    distinct = F.array_distinct(values)
    scored = F.transform(
        distinct,
        lambda v: F.named_struct(
            F.lit("neg_count"),
            -F.size(F.filter(values, lambda x: x.eqNullSafe(v))),
            F.lit("present"),
            v.isNotNull(),
            F.lit("value"),
            v,
        ),
    )
    return F.array_min(scored).getField("value")


def _dated_days(docs: DataFrame) -> DataFrame:
    return days(docs).where((F.size("records") > 0) & F.col("date").isNotNull())


def _latest_day(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per station-day: latest-landed document, then later element."""
    best = F.max_by(F.struct(*cols), F.struct("landed_at", "doc_id", "day_seq")).alias("_best")
    return df.groupBy("station_id", "date").agg(best).select(
        "station_id", "date", *[F.col("_best").getField(c).alias(c) for c in cols]
    )


def condition_modes(docs: DataFrame) -> DataFrame:
    """Each historical day's most frequent phrase, UV label and wind label."""
    d = _dated_days(docs).select(
        "station_id",
        "date",
        "landed_at",
        "doc_id",
        "day_seq",
        *[array_mode(_texts(F.col("records"), raw)).alias(col) for raw, col in LABELS],
        F.size("records").cast("int").alias("n_readings"),
    )
    return _latest_day(d, ["forecast_desc", "uv", "wind_direction_cardinal", "n_readings"])


def _dec(c: str) -> Column:
    return F.col(c).try_cast("decimal(34,12)")


def _strict(agg: Column, c: str, skip_nulls: bool = False) -> Column:
    """NULL when any record of the day lacks the value (the historical
    formulas); with ``skip_nulls`` the present values are used."""
    if skip_nulls:
        return agg
    return F.when(F.count(F.col(c)) == F.count(F.lit(1)), agg)


def _r2(x: Column) -> Column:
    return F.round(x, 2).cast("double")


def _zero(x: Column) -> Column:
    return F.coalesce(x, F.lit(0.0))


DAY_KEYS = [
    "station_id",
    "month",
    "path",
    "doc_id",
    "landed_at",
    "day_seq",
    "date",
    "reason",
    "forecast_desc",
    "uv",
    "wind_direction_cardinal",
    "n_readings",
]


def day_summaries(docs: DataFrame, skip_nulls: bool = False, integers_only: bool = False) -> DataFrame:
    """One row per day element of every parseable document, with the
    historical formulas applied, plus one row per unparseable document
    carrying its ``reason``.  Each body is parsed once; the modes are
    computed on the day's record array and the numeric formulas are a
    hash aggregate over readings that all come from one row.

    ``skip_nulls`` makes the strict means and the snow sum use the present
    values instead of turning NULL (and then 0) when one reading lacks a
    value.  ``integers_only`` sums only whole-number visibility and
    precipitation readings, as a reader that keeps the integer branch of
    mixed JSON number types would."""
    checked = parseable(docs)
    staged = checked.select(
        "doc_id",
        "station_id",
        "month",
        "path",
        "landed_at",
        "reason",
        F.posexplode_outer(F.when(F.col("reason").isNull(), _days_of_body())).alias("day_seq", "_d"),
    )
    records = F.col("_d").getField("observations")
    day_rows = staged.select(
        "doc_id",
        "station_id",
        "month",
        "path",
        "landed_at",
        "reason",
        F.col("day_seq").cast("int").alias("day_seq"),
        records.alias("records"),
        parse_compact(text_of(F.get(records, 0).getField("date"))).alias("date"),
        *[array_mode(_texts(records, raw)).alias(col) for raw, col in LABELS],
        F.size(records).cast("int").alias("n_readings"),
    )
    labels = dict(LABELS).values()
    numeric = [(raw, col, t) for raw, col, t in HISTORY_READING_FIELDS if col not in labels]
    flat = day_rows.select(*DAY_KEYS, F.explode_outer("records").alias("_r")).select(
        *DAY_KEYS, *[field_value(F.col("_r"), raw, t).alias(col) for raw, col, t in numeric]
    )

    def strict_mean_2(c: str) -> Column:
        return _r2(_zero(_strict(F.avg(_dec(c)), c, skip_nulls))).alias(c)

    def summed(c: str) -> Column:
        value = _dec(c)
        if integers_only:
            value = F.when(value == F.floor(value), value)
        return F.sum(F.coalesce(value, F.lit(0)))

    return flat.groupBy(*DAY_KEYS).agg(
        F.round(_strict(F.avg(_dec("temperature")), "temperature", skip_nulls), 0).try_cast("int").alias("temperature"),
        strict_mean_2("dew_point"),
        strict_mean_2("heat_index"),
        strict_mean_2("relative_humidity"),
        strict_mean_2("pressure"),
        summed("visibility").cast("double").alias("visibility"),
        strict_mean_2("wind_chill"),
        F.round(_strict(F.avg(_dec("wind_direction")), "wind_direction", skip_nulls), 0).try_cast("int").alias("wind_direction"),
        _r2(_zero(F.avg(_dec("gust")))).alias("gust"),
        strict_mean_2("wind_speed"),
        _r2(summed("total_precipitation")).alias("total_precipitation"),
        _r2(_zero(_strict(F.sum(_dec("total_snow")), "total_snow", skip_nulls))).alias("total_snow"),
        strict_mean_2("uv_index"),
        F.round(_strict(F.avg(_dec("feels_like")), "feels_like", skip_nulls), 0).try_cast("int").alias("feels_like"),
    )


def latest_days(summaries: DataFrame) -> DataFrame:
    """Daily rows from day summaries: dated, non-empty days only, one per
    station-day (latest-landed document, then later element)."""
    usable = summaries.where(F.col("date").isNotNull() & (F.col("n_readings") > 0))
    measures = [c for c in ROLLUP_COLUMNS if c not in ("station_id", "date")]
    return _latest_day(usable, measures).select(*ROLLUP_COLUMNS)


def historical_rollup(docs: DataFrame, skip_nulls: bool = False, integers_only: bool = False) -> DataFrame:
    """Nested monthly documents -> daily rows by the historical formulas
    (see :func:`day_summaries` for the options)."""
    return latest_days(day_summaries(docs, skip_nulls, integers_only))
