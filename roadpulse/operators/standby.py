"""Places for response teams to wait, so that many past incidents lie close to one.

Choosing places one after another, each time the one that reaches the most incidents not
yet reached, needs the reach of every grid cell.  The cells within reach of an incident
form one run per grid row, so an incident adds its weight where each run starts and takes
it away behind its end; running totals along the rows then give the reach of all cells at
once, without pairs of cells and incidents.  After each choice only the incidents that it
newly reaches are taken off the totals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, haversine_km
from roadpulse.session import work_root

CELL = ["lat_grid", "lon_grid"]
POSITIONS = ("rank int, lat_grid int, lon_grid int, latitude double, longitude double, newly_covered bigint, "
             "covered_share double")
_NEAR_CELL = 1e-4  # in cells, some 10 mm


def cell_reach(points: DataFrame, cells: DataFrame, radius_km: float, grid_scale: float = 1000.0) -> DataFrame:
    """(lat_grid, lon_grid, reached): weight of the points within ``radius_km`` of each cell.

    ``points`` holds latitude, longitude and weight, ``cells`` distinct grid cells; a
    cell stands at its numbers over ``grid_scale``.  Meant for areas away from the poles
    and the date line.
    """
    lat, lon, row = F.col("latitude"), F.col("longitude"), F.col("lat_grid")
    rows = radius_km / KM_PER_DEGREE * grid_scale
    by_row = points.select("latitude", "longitude", "weight", F.explode(F.sequence(
        F.floor(lat * grid_scale - rows).cast("int"), F.ceil(lat * grid_scale + rows).cast("int"))).alias("lat_grid"))
    cell_lat = row / grid_scale
    chord = ((math.sin(radius_km / EARTH_RADIUS_KM / 2) ** 2 - F.sin(F.radians(cell_lat - lat) / 2) ** 2)
             / (F.cos(F.radians(lat)) * F.cos(F.radians(cell_lat))))
    half = F.degrees(2 * F.asin(F.sqrt(F.greatest(chord, F.lit(0.0)))))

    def within(cell: Column) -> Column:
        return haversine_km(lat, lon, cell_lat, cell / grid_scale) <= radius_km

    # An end that lies almost on a cell is settled by the distance itself, which costs more than all the rest.
    runs = by_row.select("*", ((lon - half) * grid_scale).alias("west"), ((lon + half) * grid_scale).alias("east"))
    first, last = (F.round(c).cast("int") for c in ("west", "east"))
    runs = runs.select(
        "lat_grid", "weight",
        F.when(F.abs(F.col("west") - first) > _NEAR_CELL, F.ceil("west").cast("int")).when(
            within(first), first).otherwise(first + 1).alias("first"),
        F.when(F.abs(F.col("east") - last) > _NEAR_CELL, F.floor("east").cast("int") + 1).when(
            within(last), last + 1).otherwise(last).alias("behind"))
    # An empty run adds and takes away at one cell.  A filter would work out its angles several times over.
    runs = runs.withColumn("behind", F.greatest("first", "behind"))
    steps = runs.select("lat_grid", F.explode(F.array(
        F.struct(F.col("first").alias("lon_grid"), F.col("weight").alias("step")),
        F.struct(F.col("behind").alias("lon_grid"), (-F.col("weight")).alias("step")))).alias("s")).select(
        "lat_grid", "s.*", F.lit(False).alias("asked"))
    # A row holds no more than one entry per cell across the area, however many incidents there are.
    merged = steps.unionByName(cells.select(*CELL, F.lit(0).cast("long").alias("step"), F.lit(True).alias("asked"))) \
        .groupBy(*CELL).agg(F.sum("step").alias("step"), F.max("asked").alias("asked"))
    along = Window.partitionBy("lat_grid").orderBy("lon_grid")
    return merged.withColumn("reached", F.sum("step").over(along)).filter("asked").select(*CELL, "reached")


def weighted_points(incidents: DataFrame) -> DataFrame:
    """Each place of incidents once with their number as its weight, in equal parts for all tasks.

    A place stands for dozens of rows later, so the table is spread however few bytes it has.
    """
    parts = int(incidents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = incidents.groupBy("latitude", "longitude", *CELL).agg(F.count("*").alias("weight"))
    return places.repartition(parts, "latitude", "longitude")


def standby_positions(incidents: DataFrame, positions: int = 20, radius_km: float = 2.0,
                      grid_scale: float = 1000.0) -> DataFrame:
    """Up to ``positions`` grid cells, each reaching the most incidents that none before it reaches.

    ``incidents`` holds latitude, longitude and their grid cell.  Of equal cells the one
    with the smallest numbers is taken.  The choice ends early once every incident is
    reached; without incidents there are no positions.
    """
    spark = incidents.sparkSession
    work_root(spark)
    points = weighted_points(incidents).checkpoint()
    cells = points.select(*CELL).distinct()
    total = points.agg(F.sum("weight")).first()[0] or 0
    reach = cell_reach(points, cells, radius_km, grid_scale).checkpoint()
    open_points, chosen, covered = points, [], 0
    while len(chosen) < positions and covered < total:
        best = reach.orderBy(F.col("reached").desc(), *CELL).first()
        if not best["reached"]:
            break
        at = best["lat_grid"] / grid_scale, best["lon_grid"] / grid_scale
        covered += best["reached"]
        chosen.append((len(chosen) + 1, best["lat_grid"], best["lon_grid"], *at, best["reached"], covered / total))
        near = haversine_km(F.col("latitude"), F.col("longitude"), F.lit(at[0]), F.lit(at[1])) <= radius_km
        # Only cells within twice the radius lose some of their reach.
        band = 2 * radius_km / KM_PER_DEGREE * grid_scale + 1
        beside = reach.filter(F.abs(F.col("lat_grid") - best["lat_grid"]) <= band)
        lost = cell_reach(open_points.filter(near), beside, radius_km, grid_scale).withColumnRenamed("reached", "lost")
        open_points = open_points.filter(~near)
        reach = reach.join(lost.filter("lost > 0"), CELL, "left").select(
            *CELL, (F.col("reached") - F.coalesce("lost", F.lit(0))).alias("reached")).filter("reached > 0").checkpoint()
    return spark.createDataFrame(chosen, POSITIONS)
