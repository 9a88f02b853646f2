"""Geographic payload filters over valid points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.operators.series import haversine_km
from vesper.plans import inputs
from vesper.sources.tables import read_table


def _geo_points(spark: SparkSession, base: str) -> DataFrame:
    vp = inputs.valid_points(spark, base, ("geo",))
    return vp.filter(F.col("geo").isNotNull() & F.col("geo.lat").isNotNull() & F.col("geo.lon").isNotNull()).select(
        "point_id", F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon")
    )


def station_centres(spark: SparkSession, base: str) -> DataFrame:
    """Each station's first non-null latitude and longitude by reading time."""
    r = read_table(spark, base, "readings")
    return r.groupBy("station_id").agg(
        F.min_by("lat", F.when(F.col("lat").isNotNull(), F.col("ts"))).alias("lat"),
        F.min_by("lon", F.when(F.col("lon").isNotNull(), F.col("ts"))).alias("lon"),
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def within_radius(centres: DataFrame, pts: DataFrame, radius_km: float) -> DataFrame:
    """(centre id, point id, distance_km) for points within ``radius_km`` (haversine).

    Latitude bands as tall as the radius block the join (a point meets the centres of
    its own and the two neighbouring bands); the exact distance decides."""
    band = radius_km / 111.0
    c = centres.withColumn("_band", F.floor(F.col("lat") / band).cast("bigint")).select(
        "station_id", F.col("lat").alias("clat"), F.col("lon").alias("clon"),
        F.explode(F.array(F.col("_band") - 1, F.col("_band"), F.col("_band") + 1)).alias("_band"),
    )
    p = pts.withColumn("_band", F.floor(F.col("lat") / band).cast("bigint"))
    j = p.join(c, "_band").withColumn("distance_km", haversine_km("clat", "clon", "lat", "lon"))
    return j.filter(F.col("distance_km") <= radius_km).select("station_id", "point_id", "distance_km")


def geo_radius_filter(spark: SparkSession, base: str, radius_km: float = 500.0) -> DataFrame:
    """Valid points within 500 km of each reading station."""
    return within_radius(station_centres(spark, base), _geo_points(spark, base), radius_km)


def geo_box_filter(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """Point counts in 10-by-10-degree boxes (latitude -60..70, longitude -180..180)."""
    p = _geo_points(spark, base)
    boxes = p.select(
        (F.floor(F.col("lat") / size) * size).cast("int").alias("lat_lo"),
        (F.floor(F.col("lon") / size) * size).cast("int").alias("lon_lo"),
    ).filter(F.col("lat_lo").between(-60, 60) & F.col("lon_lo").between(-180, 170))
    return boxes.groupBy("lat_lo", "lon_lo").agg(F.count("*").alias("points"))
