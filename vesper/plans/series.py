"""Sensor-series jobs over the landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.operators import series as S
from vesper.operators.periods import similar_periods as find_periods
from vesper.session import new_table_path
from vesper.sources.tables import read_table


def _clean(spark: SparkSession, base: str) -> DataFrame:
    clean, _ = S.clean_readings(read_table(spark, base, "readings"))
    return clean


def clean_readings(spark: SparkSession, base: str) -> DataFrame:
    """Validated, deduplicated readings; bad rows quarantined, clean rows by variable."""
    clean, bad = S.clean_readings(read_table(spark, base, "readings"))
    bad.write.mode("overwrite").parquet(new_table_path(spark, "readings_quarantine"))
    path = new_table_path(spark, "readings_clean")
    clean.write.mode("overwrite").partitionBy("variable").parquet(path)
    return spark.read.parquet(path).select("station_id", "variable", "ts", "value")


def _tavg(spark: SparkSession, base: str) -> DataFrame:
    return _clean(spark, base).filter(F.col("variable") == "tavg")


def rolling_stats(spark: SparkSession, base: str, n: int = 6) -> DataFrame:
    """Mean and population std of each station's last 6 temperature readings."""
    return S.rolling_stats(_tavg(spark, base), ["station_id"], n).select("station_id", "ts", "mean", "std")


def series_stats(spark: SparkSession, base: str) -> DataFrame:
    """Moments, slope, lag-1 autocorrelation and median of each station's temperatures."""
    return S.series_stats(_tavg(spark, base), ["station_id"])


def ema_series(spark: SparkSession, base: str, alpha: float = 0.3) -> DataFrame:
    """Exponential moving average of hourly mean temperature per station."""
    h = S.hourly_mean(_clean(spark, base))
    return S.ema(h, ["station_id"], "hour", alpha).select("station_id", "hour", "value", "ema")


def holt_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day Holt forecast per station with intervals and a trend label."""
    d = S.daily_mean(_clean(spark, base), min_days=3)
    return S.holt_forecast(d)


def regime_change(spark: SparkSession, base: str) -> DataFrame:
    """Two-sided CUSUM score and change probability of each station's daily temperature."""
    d = S.daily_mean(_clean(spark, base), min_days=3)
    return S.cusum(d, ["station_id"], "day").select("station_id", "day", "cusum", "probability")


def zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Rolling z-score outliers of every station and variable series."""
    r = S.zscore_anomalies(_clean(spark, base), ["station_id", "variable"])
    return r.select("station_id", "variable", "ts", "value", "z")


def seasonal_decompose(spark: SparkSession, base: str) -> DataFrame:
    """Hourly temperature split into trend, daily seasonal pattern and residual."""
    h = S.hourly_mean(_clean(spark, base))
    return S.seasonal_decompose(h, ["station_id"], 24)


def correlation_network(
    spark: SparkSession, base: str, max_km: float = 500.0, min_days: int = 30, min_corr: float = 0.5
) -> DataFrame:
    """Station pairs within max_km whose daily temperatures correlate (|r| >= min_corr)."""
    r = read_table(spark, base, "readings")
    pos = r.groupBy("station_id").agg(
        F.min_by("lat", F.when(F.col("lat").isNotNull(), F.col("ts"))).alias("lat"),
        F.min_by("lon", F.when(F.col("lon").isNotNull(), F.col("ts"))).alias("lon"),
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    # blocking on latitude bands about max_km tall; the exact distance test follows
    band = max_km / 111.0
    p = pos.withColumn("_band", F.floor(F.col("lat") / band).cast("bigint"))
    a = p.select(F.col("station_id").alias("a"), F.col("lat").alias("la"), F.col("lon").alias("oa"), "_band")
    b = p.select(
        F.col("station_id").alias("b"),
        F.col("lat").alias("lb"),
        F.col("lon").alias("ob"),
        F.explode(F.array(F.col("_band") - 1, F.col("_band"), F.col("_band") + 1)).alias("_band"),
    )
    pairs = a.join(b, "_band").filter(F.col("a") < F.col("b"))
    pairs = pairs.filter(S.haversine_km("la", "oa", "lb", "ob") <= max_km).select("a", "b")
    d = S.daily_mean(_clean(spark, base))
    da = d.select(F.col("station_id").alias("a"), "day", F.col("value").alias("x"))
    db = d.select(F.col("station_id").alias("b"), "day", F.col("value").alias("y"))
    joined = pairs.join(da, "a").join(db, ["b", "day"])
    stats = joined.groupBy("a", "b").agg(*S.pearson("x", "y"))
    return stats.filter((F.col("days") >= min_days) & (F.abs("r") >= min_corr)).select(
        "a", "b", F.col("days").cast("bigint"), "r", F.abs("r").alias("weight")
    )


def similar_periods(spark: SparkSession, base: str) -> DataFrame:
    """The three most similar earlier weeks of every week of a station's hourly temperatures."""
    return find_periods(S.hourly_mean(_clean(spark, base)), "station_id", "hour", "value")
