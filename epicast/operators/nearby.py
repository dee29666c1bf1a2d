"""Places close to each other, by great-circle distance."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere, in kilometres, of two points given in degrees."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), F.lit(2.0))
    along = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2.0))
    half_chord = F.sqrt(across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def places_within(locations: DataFrame, km: float) -> DataFrame:
    """Ordered pairs of different places at most ``km`` apart: ``location``,
    ``other`` and their distance ``km``.

    Places are put into cubes of edge ``km`` around the globe, so a place only
    meets those of its own and the touching cubes, at the poles and the date
    line too. A place with a null or NaN coordinate is near to none.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    # a little wider than the distance, so that rounding separates no pair
    cube = [F.floor(a * (EARTH_RADIUS_KM / (km * 1.001))) for a in axes]
    placed = locations.where("lat is not null and lon is not null and not isnan(lat) and not isnan(lon)")
    placed = placed.select("location", "lat", "lon", F.array(*cube).alias("cube"))
    around = F.array(*[F.array(*[F.col("cube")[i] + step for i, step in enumerate(steps)]) for steps in product((-1, 0, 1), repeat=3)])
    a = placed.select("location", F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.explode(around).alias("cube"))
    b = placed.select(F.col("location").alias("other"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "cube")
    distance = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    pairs = a.join(b, "cube").where("location != other").select("location", "other", distance.alias("km"))
    return pairs.where(F.col("km") <= km)
