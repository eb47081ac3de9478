"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: landed rows, parsed provider records, snapshots and the
68-column feature table all have a fixed layout, with nulls for missing values.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at_utc", T.TimestampType()),
        T.StructField("provider", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("poll_minutes", T.LongType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

BACKUP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RUN_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

FEATURE_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("feature_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("feature_group", T.StringType()),
        T.StructField("since_version", T.LongType()),
    ]
)

# One forecast entry of the air-quality provider: daily average, day, max, min.
FORECAST_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("avg", T.DoubleType()),
            T.StructField("day", T.DateType()),
            T.StructField("max", T.DoubleType()),
            T.StructField("min", T.DoubleType()),
        ]
    )
)

# Sub-index codes of the air-quality payload and the record field each one fills.
IAQI_FIELDS = [
    ("pm25", "pm25_iaqi"),
    ("pm10", "pm10_iaqi"),
    ("no2", "no2_iaqi"),
    ("o3", "o3_iaqi"),
    ("co", "co_iaqi"),
    ("so2", "so2_iaqi"),
    ("t", "temperature_c"),
    ("h", "humidity_pct"),
    ("p", "pressure_hpa"),
    ("w", "wind_speed"),
]

AIR_RECORD_FIELDS = (
    ["source", "station", "aqi", "dominant_pollutant"]
    + [f for _, f in IAQI_FIELDS]
    + ["forecast_pm25", "forecast_o3", "forecast_uvi"]
)

# Keys the weather provider must send under current_weather.
CURRENT_WEATHER_KEYS = ["temperature", "windspeed", "winddirection", "weathercode"]

# Hourly weather arrays and the record field holding the value at the fetch hour.
HOURLY_FIELDS = [
    ("temperature_2m", "hourly_temp_c"),
    ("relativehumidity_2m", "hourly_humidity"),
    ("apparent_temperature", "apparent_temp_c"),
    ("precipitation", "precipitation_mm"),
    ("rain", "rain_mm"),
    ("windspeed_10m", "windspeed_kmh"),
    ("winddirection_10m", "winddir_deg"),
    ("windgusts_10m", "windgusts_kmh"),
    ("uv_index", "uv_index"),
    ("visibility", "visibility_m"),
    ("surface_pressure", "pressure_hpa"),
    ("cloudcover", "cloudcover_pct"),
    ("dewpoint_2m", "dewpoint_c"),
]

# 24-hour series kept from the 72-hour forecast: (hourly array, record field).
DAY_SLICE_FIELDS = [
    ("temperature_2m", "hourly_temps"),
    ("windspeed_10m", "hourly_winds"),
    ("relativehumidity_2m", "hourly_humidity_arr"),
]

WEATHER_RECORD_FIELDS = (
    ["source", "current_temp_c", "current_wind_kmh", "current_wind_dir", "weathercode"]
    + [f for _, f in HOURLY_FIELDS]
    + [f for _, f in DAY_SLICE_FIELDS]
    + ["daily"]
)

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()

# The feature table: 68 columns in their stored order, grouped as
# key, time, weather, pollutant, derived, history and target.
FEATURE_GROUPS: list[tuple[str, list[tuple[str, T.DataType]]]] = [
    ("key", [("timestamp", T.TimestampType()), ("city", _S)]),
    (
        "time",
        [
            ("hour", _L),
            ("day_of_week", _L),
            ("month", _L),
            ("day_of_year", _L),
            ("hour_sin", _D),
            ("hour_cos", _D),
            ("month_sin", _D),
            ("month_cos", _D),
            ("doy_sin", _D),
            ("doy_cos", _D),
            ("is_weekend", _L),
            ("is_peak_hour", _L),
            ("is_night", _L),
            ("season", _L),
        ],
    ),
    (
        "weather",
        [
            ("temp_c", _D),
            ("humidity_pct", _D),
            ("windspeed_kmh", _D),
            ("winddir_deg", _D),
            ("windgusts_kmh", _D),
            ("pressure_hpa", _D),
            ("uv_index", _D),
            ("dew_point_c", _D),
            ("cloudcover_pct", _D),
            ("visibility_m", _D),
            ("precipitation_mm", _D),
            ("rain_mm", _D),
            ("heat_index_c", _D),
            ("wind_chill_c", _D),
            ("apparent_temp_delta", _D),
            ("weathercode", _L),
        ],
    ),
    (
        "pollutant",
        [
            ("aqi", _D),
            ("dominant_poll", _S),
            ("pm25_iaqi", _D),
            ("pm10_iaqi", _D),
            ("no2_iaqi", _D),
            ("o3_iaqi", _D),
            ("co_iaqi", _D),
            ("so2_iaqi", _D),
            ("aqi_cat_ordinal", _L),
            ("aqi_cat_label", _S),
        ],
    ),
    (
        "derived",
        [
            ("pollution_accumulation_idx", _D),
            ("ventilation_idx", _D),
            ("humidity_pm25_interaction", _D),
            ("uv_o3_interaction", _D),
            ("temp_range_c", _D),
            ("temp_variance", _D),
            ("wind_variance", _D),
        ],
    ),
    (
        "history",
        [
            ("aqi_lag_1h", _D),
            ("aqi_lag_3h", _D),
            ("aqi_lag_6h", _D),
            ("aqi_lag_24h", _D),
            ("aqi_rolling_3h_mean", _D),
            ("aqi_rolling_3h_std", _D),
            ("aqi_rolling_6h_mean", _D),
            ("aqi_rolling_24h_mean", _D),
            ("aqi_rolling_24h_max", _D),
            ("aqi_change_rate_1h", _D),
            ("aqi_change_rate_6h", _D),
            ("aqi_change_rate_24h", _D),
        ],
    ),
    (
        "target",
        [
            ("target_aqi_current", _D),
            ("target_aqi_cat_current", _L),
            ("target_pm25_day1_avg", _D),
            ("target_aqi_cat_day1", _L),
            ("target_pm25_day2_avg", _D),
            ("target_aqi_cat_day2", _L),
            ("target_trend_direction", _L),
        ],
    ),
]

FEATURE_FIELDS: list[tuple[str, T.DataType]] = [f for _, fs in FEATURE_GROUPS for f in fs]
FEATURE_COLUMNS: list[str] = [n for n, _ in FEATURE_FIELDS]
FEATURE_TYPES: dict[str, T.DataType] = dict(FEATURE_FIELDS)
FEATURE_GROUP_OF: dict[str, str] = {n: g for g, fs in FEATURE_GROUPS for n, _ in fs}
FEATURE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FEATURE_FIELDS])

KEY_COLUMNS = ["timestamp", "city"]
TEXT_FEATURES = ["city", "dominant_poll", "aqi_cat_label"]
NUMERIC_FEATURES: list[str] = [
    n for n, t in FEATURE_FIELDS if n not in KEY_COLUMNS and n not in TEXT_FEATURES
]
HISTORY_COLUMNS: list[str] = [n for n, _ in dict(FEATURE_GROUPS)["history"]]
TARGET_COLUMNS: list[str] = [n for n, _ in dict(FEATURE_GROUPS)["target"]]

# Labels of the default training view; the other target columns stay features.
DEFAULT_LABELS = ["target_aqi_current", "target_aqi_cat_current", "target_trend_direction"]

FEATURE_TABLE_NAME = "weather_aqi_features"
FEATURE_TABLE_VERSION = 1
TRAINING_VIEW_NAME = "aqi_training_view"
TRAINING_VIEW_VERSION = 1
PARTITION_COLUMN = "date"
