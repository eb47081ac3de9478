"""Feature jobs: each feature group on its own, and the flagship 68-column table.

The single-group jobs return ``city``, ``timestamp`` and the group's columns for
every reading; they share the expressions of the full table, so a group computed
alone equals the same columns of the table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir, history_chunk_seconds, new_workspace
from airloom.functions.calendar import dow_cyclic as dow_cyclic_columns
from airloom.functions.history import history_features
from airloom.operators import features as feat
from airloom.operators.assemble import snapshots_from_verdicts
from airloom.operators.landing import latest_deliveries, rejects, with_verdicts
from airloom.plans import common
from airloom.schemas import FEATURE_TYPES
from airloom.sinks import store
from airloom.sources import tables

READING_KEY = ["city", "timestamp"]


def _scalar(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    cols = feat.scalar_columns()
    r = common.readings(spark, tables_dir)
    return r.select(*READING_KEY, *[cols[n].cast(FEATURE_TYPES[n]).alias(n) for n in names])


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["hour", "day_of_week", "month", "day_of_year"])


def cyclic_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["hour_sin", "hour_cos", "month_sin", "month_cos", "doy_sin", "doy_cos"])


def time_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["is_weekend", "is_peak_hour", "is_night"])


def season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["season"])


def dow_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-of-week encoding, kept outside the 68 stored columns."""
    dow = feat.scalar_columns()["day_of_week"]
    cols = dow_cyclic_columns(dow)
    r = common.readings(spark, tables_dir)
    return r.select(*READING_KEY, cols["dow_sin"].alias("dow_sin"), cols["dow_cos"].alias("dow_cos"))


def weather_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(
        spark,
        tables_dir,
        [
            "temp_c",
            "humidity_pct",
            "windspeed_kmh",
            "winddir_deg",
            "windgusts_kmh",
            "pressure_hpa",
            "uv_index",
            "dew_point_c",
            "cloudcover_pct",
            "visibility_m",
            "precipitation_mm",
            "rain_mm",
            "weathercode",
        ],
    )


def heat_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["heat_index_c"])


def wind_chill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["wind_chill_c"])


def apparent_temp_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["apparent_temp_delta"])


def pollutant_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(
        spark,
        tables_dir,
        [
            "aqi",
            "dominant_poll",
            "pm25_iaqi",
            "pm10_iaqi",
            "no2_iaqi",
            "o3_iaqi",
            "co_iaqi",
            "so2_iaqi",
            "aqi_cat_ordinal",
            "aqi_cat_label",
        ],
    )


def aqi_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["aqi", "aqi_cat_ordinal", "aqi_cat_label"])


def pollution_accumulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["pollution_accumulation_idx"])


def ventilation_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["ventilation_idx"])


def humidity_pm25_interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["humidity_pm25_interaction"])


def uv_o3_interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["uv_o3_interaction"])


def diurnal_temp_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["temp_range_c"])


def diurnal_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["temp_variance", "wind_variance"])


def target_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["target_aqi_current", "target_aqi_cat_current"])


def target_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(
        spark,
        tables_dir,
        ["target_pm25_day1_avg", "target_aqi_cat_day1", "target_pm25_day2_avg", "target_aqi_cat_day2"],
    )


def target_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scalar(spark, tables_dir, ["target_trend_direction"])


def _with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    r = common.readings(spark, tables_dir).select(*READING_KEY, "aqicn").checkpoint()
    return feat.with_aqi_history(r, history_chunk_seconds(spark))


def history_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null aqi of each reading's previous 48 readings in its city, oldest first."""
    return _with_history(spark, tables_dir).select(*READING_KEY, "aqi_history")


def _history(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    cols = history_features(F.col("aqi_history"))
    return _with_history(spark, tables_dir).select(*READING_KEY, *[cols[n].alias(n) for n in names])


def aqi_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, ["aqi_lag_1h", "aqi_lag_3h", "aqi_lag_6h", "aqi_lag_24h"])


def aqi_rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, ["aqi_rolling_3h_mean", "aqi_rolling_6h_mean", "aqi_rolling_24h_mean"])


def aqi_rolling_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, ["aqi_rolling_3h_std"])


def aqi_rolling_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, ["aqi_rolling_24h_max"])


def aqi_change_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, ["aqi_change_rate_1h", "aqi_change_rate_6h", "aqi_change_rate_24h"])


def feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 68-column feature table of every reading, as a lazy plan (nothing written)."""
    return feat.feature_rows(common.readings(spark, tables_dir), history_chunk_seconds(spark))


def build_feature_table(landed: DataFrame, locations: DataFrame, workspace: str) -> str:
    """Landing to stored feature table: quarantine rejects, then write features by UTC date.

    The deduplicated deliveries feed two outputs, so they are persisted once
    instead of being shuffled again for the second write. Returns the table path.
    """
    spark = landed.sparkSession
    deliveries = latest_deliveries(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged = with_verdicts(deliveries)
        rejects(judged).write.mode("overwrite").parquet(f"{workspace}/quarantine")
        snaps = snapshots_from_verdicts(judged, locations)
        rows = feat.feature_rows(feat.readings(snaps), history_chunk_seconds(spark))
        path = f"{workspace}/{store.FEATURE_DIR}"
        store.write_features(rows, path)
    finally:
        deliveries.unpersist()
    return path


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: landed payloads to the stored 68-column feature table, returned as value maps."""
    ws = new_workspace(spark, "feature_table")
    path = build_feature_table(tables.landed(spark, tables_dir), tables.locations(spark, tables_dir), ws)
    return feat.as_value_map(store.read_features(spark, path))
