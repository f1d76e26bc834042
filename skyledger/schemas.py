"""Column layouts shared by sources, operators and sinks."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 daily measures in table order, with their stored types.
MEASURES: list[tuple[str, T.DataType]] = [
    ("temperature", T.IntegerType()),
    ("forecast_desc", T.StringType()),
    ("dew_point", T.FloatType()),
    ("heat_index", T.FloatType()),
    ("relative_humidity", T.FloatType()),
    ("pressure", T.FloatType()),
    ("visibility", T.FloatType()),
    ("wind_chill", T.FloatType()),
    ("wind_direction", T.IntegerType()),
    ("wind_direction_cardinal", T.StringType()),
    ("gust", T.FloatType()),
    ("wind_speed", T.FloatType()),
    ("total_precipitation", T.FloatType()),
    ("total_snow", T.FloatType()),
    ("uv", T.StringType()),
    ("uv_index", T.FloatType()),
    ("feels_like", T.IntegerType()),
]
MEASURE_NAMES = [name for name, _ in MEASURES]
FLOAT_MEASURES = [name for name, t in MEASURES if isinstance(t, T.FloatType)]
INT_MEASURES = [name for name, t in MEASURES if isinstance(t, T.IntegerType)]
LABEL_MEASURES = [name for name, t in MEASURES if isinstance(t, T.StringType)]

# The daily table as the rollups produce it: floats widened to double.
ROLLUP_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType())]
    + [
        T.StructField(n, T.DoubleType() if isinstance(t, T.FloatType) else t)
        for n, t in MEASURES
    ]
)
ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]

# The daily table as stored in its files (date still text).
STORED_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
    + [T.StructField(n, t) for n, t in MEASURES]
)

# One reading of a landed document: raw JSON field -> (column, type).
# Integer columns take whole JSON numbers only; measures are doubles.
READING_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("temp", "temperature", T.IntegerType()),
    ("wx_phrase", "forecast_desc", T.StringType()),
    ("dewPt", "dew_point", T.DoubleType()),
    ("heat_index", "heat_index", T.DoubleType()),
    ("rh", "relative_humidity", T.DoubleType()),
    ("pressure", "pressure", T.DoubleType()),
    ("vis", "visibility", T.DoubleType()),
    ("wc", "wind_chill", T.DoubleType()),
    ("wdir", "wind_direction", T.IntegerType()),
    ("wdir_cardinal", "wind_direction_cardinal", T.StringType()),
    ("gust", "gust", T.DoubleType()),
    ("wspd", "wind_speed", T.DoubleType()),
    ("precip_total", "total_precipitation", T.DoubleType()),
    ("snow_hrly", "total_snow", T.DoubleType()),
    ("uv_desc", "uv", T.StringType()),
    ("uv_index", "uv_index", T.DoubleType()),
    ("feels_like", "feels_like", T.IntegerType()),
]

# Daily summaries take any JSON number, fractions included.
ROLLUP_READING_FIELDS = [
    (raw, col, T.DoubleType() if isinstance(t, T.IntegerType) else t) for raw, col, t in READING_FIELDS
]

# The historical documents carry hourly precipitation instead of the
# running total; every other field is read as in daily summaries.
HISTORY_READING_FIELDS = [
    ("precip_hrly" if raw == "precip_total" else raw, col, t) for raw, col, t in ROLLUP_READING_FIELDS
]

READING_COLUMNS = [col for _, col, _ in READING_FIELDS]

# Landed daily documents as they arrive (one row per landing).
DAY_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("req_date", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MONTH_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

WEATHER_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("main", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("icon", T.StringType()),
        ]
    )
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_offset", T.IntegerType()),
        T.StructField(
            "current",
            T.StructType(
                [
                    T.StructField("dt", T.LongType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("pressure", T.IntegerType()),
                    T.StructField("humidity", T.IntegerType()),
                    T.StructField("dew_point", T.DoubleType()),
                    T.StructField("uvi", T.DoubleType()),
                    T.StructField("clouds", T.IntegerType()),
                    T.StructField("visibility", T.IntegerType()),
                    T.StructField("wind_speed", T.DoubleType()),
                    T.StructField("wind_deg", T.DoubleType()),
                    T.StructField("wind_gust", T.DoubleType()),
                    T.StructField("weather", WEATHER_SCHEMA),
                ]
            ),
        ),
    ]
)
