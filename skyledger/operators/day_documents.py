"""Landed daily documents: validation, the current landing of each
station-day, typed readings and the daily rollup.

A station-day can land many times (hourly partials, refetches, backfills).
The *current landing* is the valid document with the latest ``landed_at``,
ties going to the larger ``doc_id``.

The rollup never moves document bodies across the network: each valid
document is parsed where it is read, its readings are summarised per
document (all readings of a document sit in one task, so the partial
aggregate already reduces them to one row), and only those per-document
summaries are shuffled to pick the current landing of each station-day.
A station-day that lands many times (the busy station lands all day)
only adds small summary rows to that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_compact
from skyledger.functions.documents import (
    ROLLUP_RECORD_TYPE,
    checked_records,
    day_records,
    document_check,
    field_value,
    reading_columns,
    rejection_reason,
    text_of,
)
from skyledger.schemas import READING_COLUMNS, ROLLUP_COLUMNS, ROLLUP_READING_FIELDS

DOC_KEYS = ["station_id", "req_date"]
META = ["doc_id", "station_id", "req_date", "landed_at"]


def validate(docs: DataFrame) -> DataFrame:
    """Every landing with ``valid`` and the first failing check."""
    reason = rejection_reason(F.col("body"))
    return docs.select(
        "doc_id",
        "station_id",
        "req_date",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def with_validity(docs: DataFrame) -> DataFrame:
    """The landings with their rejection reason and record count, bodies
    kept.  Both come from one parse of the body."""
    return docs.withColumn("_check", document_check(F.col("body"))).select(
        *docs.columns, "_check.reason", "_check.n_records"
    )


def newest(order_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def current_landings(checked: DataFrame) -> DataFrame:
    """(station_id, req_date, doc_id) of each station-day's current landing,
    from metadata only (no body leaves its task)."""
    valid = checked.where(F.col("reason").isNull())
    return valid.groupBy(*DOC_KEYS).agg(
        F.max(F.struct("landed_at", "doc_id")).getField("doc_id").alias("doc_id")
    )


def readings(checked: DataFrame) -> DataFrame:
    """One typed row per reading of every valid landing, repeats kept.
    ``obs_seq`` is the 0-based position in the document's array and
    ``date`` is the requested day, whatever the record says."""
    valid = checked.where(F.col("reason").isNull())
    exploded = valid.select(*META, F.posexplode(day_records(F.col("body"))).alias("obs_seq", "_r"))
    r = F.col("_r")
    return exploded.select(
        "station_id",
        parse_compact(F.col("req_date")).alias("date"),
        "doc_id",
        F.col("obs_seq").cast("int").alias("obs_seq"),
        F.timestamp_seconds(r.getField("valid_time_gmt")).alias("observed_at"),
        *reading_columns(r),
        "req_date",
        "landed_at",
    )


FLAT_COLUMNS = ["station_id", "date", "doc_id", "obs_seq", "observed_at", *READING_COLUMNS]


def current_readings(checked: DataFrame) -> DataFrame:
    """Readings of the current landing of each station-day only."""
    current = current_landings(checked).select("doc_id")
    return readings(checked).join(current, "doc_id", "left_semi").select(*FLAT_COLUMNS)


def _dec(c: str) -> Column:
    # Exact decimal arithmetic so that rounding half away from zero acts on
    # the true mean.  A number of more than 22 digits before the point is no
    # reading and counts as missing; the sum of a day has room in 38 digits.
    return F.col(c).try_cast("decimal(34,12)")


def _zero(c: str) -> Column:
    return F.coalesce(_dec(c), F.lit(0).cast("decimal(34,12)"))


def _round_double(x: Column, places: int) -> Column:
    return F.round(x, places).cast("double")


def _round_int(x: Column) -> Column:
    return F.round(x, 0).try_cast("int")


LABEL_COLUMNS = ["forecast_desc", "wind_direction_cardinal", "uv"]


def record_labels(records: Column) -> list[Column]:
    """The label formulas, computed on a document's record array in the
    row that holds it: description and wind label of the earliest reading
    (NULL times last, then array position), and the greatest UV label by
    code points."""
    earliest = F.array_min(
        F.transform(
            records,
            lambda r, i: F.named_struct(
                F.lit("late"),
                r.getField("valid_time_gmt").isNull(),
                F.lit("t"),
                r.getField("valid_time_gmt"),
                F.lit("i"),
                i,
                F.lit("wx"),
                text_of(r.getField("wx_phrase")),
                F.lit("wd"),
                text_of(r.getField("wdir_cardinal")),
            ),
        )
    )
    return [
        earliest.getField("wx").alias("forecast_desc"),
        earliest.getField("wd").alias("wind_direction_cardinal"),
        F.array_max(F.transform(records, lambda r: text_of(r.getField("uv_desc")))).alias("uv"),
    ]


def numeric_aggs(zero_fill: bool = True) -> list[tuple[str, Column]]:
    """The numeric daily formulas.  With ``zero_fill`` (the stored table's
    formulas) a missing measure counts as 0 in means, sums and maxima,
    which pulls means towards 0; without it they use the present values."""
    fill = _zero if zero_fill else _dec
    return [
        ("temperature", _round_int(F.avg(_dec("temperature")))),
        ("dew_point", _round_double(F.avg(fill("dew_point")), 2)),
        ("heat_index", _round_double(F.avg(fill("heat_index")), 2)),
        ("relative_humidity", _round_double(F.avg(fill("relative_humidity")), 2)),
        ("pressure", _round_double(F.avg(fill("pressure")), 2)),
        ("visibility", _round_double(F.avg(fill("visibility")), 2)),
        ("wind_chill", _round_double(F.avg(fill("wind_chill")), 2)),
        ("wind_direction", _round_int(F.max(_dec("wind_direction")))),
        ("gust", _round_double(F.max(fill("gust")), 2)),
        ("wind_speed", _round_double(F.avg(fill("wind_speed")), 2)),
        ("total_precipitation", _round_double(F.sum(fill("total_precipitation")), 2)),
        ("total_snow", _round_double(F.sum(fill("total_snow")), 2)),
        ("uv_index", _round_double(F.max(fill("uv_index")), 2)),
        ("feels_like", _round_int(F.avg(fill("feels_like")))),
    ]


NUMERIC_READINGS = [(raw, col, t) for raw, col, t in ROLLUP_READING_FIELDS if col not in LABEL_COLUMNS]


SUMMARY_KEYS = ["station_id", "date", "doc_id", "landed_at", "req_date", "path", "source", "n_records", "reason", "body"]


def document_pass(docs: DataFrame, zero_fill: bool = True) -> DataFrame:
    """One pass over the landings: every valid landing becomes its daily
    summary, every invalid one keeps its ``reason`` and body.

    The labels are computed on the record array of each row; the numeric
    formulas aggregate the exploded readings of each landing.  Every
    aggregation buffer is numeric, so Spark plans a hash aggregate whose
    map side already reduces a landing to one row (its readings never leave
    the task that parsed them).  The result has one small row per landing,
    so a job can write its quarantine and pick current landings from it
    without parsing the bodies twice."""
    checked = docs.withColumn("_check", checked_records(F.col("body"), ROLLUP_RECORD_TYPE))
    staged = checked.select(
        *META,
        "path",
        "source",
        "_check.n_records",
        "_check.reason",
        F.when(F.col("_check.reason").isNotNull(), F.col("body")).alias("body"),
        F.col("_check.records").alias("_recs"),
    )
    keyed = staged.select(
        "*", parse_compact(F.col("req_date")).alias("date"), *record_labels(F.col("_recs"))
    )
    exploded = keyed.select(
        *SUMMARY_KEYS, *LABEL_COLUMNS, F.explode_outer("_recs").alias("_r"),
    ).select(
        "*", *[field_value(F.col("_r"), raw, t).alias(col) for raw, col, t in NUMERIC_READINGS]
    ).drop("_r")
    summary = exploded.groupBy(*SUMMARY_KEYS, *LABEL_COLUMNS).agg(
        *[agg.alias(col) for col, agg in numeric_aggs(zero_fill)]
    )
    return summary.select(*SUMMARY_KEYS, *[c for c in ROLLUP_COLUMNS if c not in ("station_id", "date")])


def pick_current(summaries: DataFrame) -> DataFrame:
    """The summary of each station-day's current landing: among valid
    landings the latest ``landed_at``, then the larger ``doc_id``.

    Validity is part of the window order and checked after it, so the
    check is not pushed below the aggregate, where it would parse every
    body a second time."""
    from pyspark.sql import Window

    valid = F.col("reason").isNull()
    w = Window.partitionBy("station_id", "date").orderBy(
        valid.desc(), F.col("landed_at").desc(), F.col("doc_id").desc()
    )
    return (
        summaries.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .where(valid)
        .select(*ROLLUP_COLUMNS)
    )


def daily_rollup(docs: DataFrame, zero_fill: bool = True) -> DataFrame:
    """Landed documents -> one daily summary row per station-day, from its
    current landing."""
    return pick_current(document_pass(docs, zero_fill))


def kept_from_metadata(landings: DataFrame) -> DataFrame:
    """The landing that stays for each station-day, chosen from per-landing
    rows without bodies (``reason``, ``landed_at``, ``doc_id``, ``source``,
    ``n_records``): the valid one with the latest ``landed_at``, then the
    larger ``doc_id``."""
    from pyspark.sql import Window

    valid = F.col("reason").isNull()
    w = Window.partitionBy(*DOC_KEYS).orderBy(valid.desc(), F.col("landed_at").desc(), F.col("doc_id").desc())
    return (
        landings.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .where(valid)
        .select(
            "station_id", "req_date", parse_compact(F.col("req_date")).alias("date"),
            "doc_id", "landed_at", "source", "n_records",
        )
    )


def with_bodies(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach each kept landing's body (a join on ``doc_id``; adaptive
    execution broadcasts the kept side when it is small)."""
    return kept.join(docs.select("doc_id", "body"), "doc_id")


def landing_manifest(kept: DataFrame) -> DataFrame:
    return kept.select("station_id", "date", "doc_id", "landed_at", "source", "n_records")
