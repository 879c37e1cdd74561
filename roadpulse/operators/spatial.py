"""Spatial grouping: connected hotspot regions and density clusters.

Density clustering (points within ``eps`` km are neighbours; a point with at
least ``min_pts`` points within ``eps``, itself included, is core) runs on a
grid whose cells have a diagonal of at most ``eps``:

* all points of one cell are mutual neighbours, so every point of a cell
  holding ``min_pts`` points is core without any pair check;
* only points of sparse cells (fewer than ``min_pts`` points) are compared
  with the points of the surrounding cells, so pair work stays linear in the
  number of points (at most ~``min_pts`` probes per neighbouring cell) even
  when one spot holds a large share of all incidents;
* cells are linked through the points that face each other across their common
  side; point pairs are only compared between cells that this leaves apart;
* identical positions are collapsed into one weighted point first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import KM_PER_DEGREE, haversine_km
from roadpulse.operators.components import connected_components
from roadpulse.session import work_root


def hotspot_regions(history: DataFrame, min_count: int = 5, mean_factor: float = 3.0) -> DataFrame:
    """Hot grid sectors joined into 8-connected regions."""
    sectors = history.groupBy("lat_grid", "lon_grid", "geo_sector").agg(
        F.count(F.lit(1)).cast("bigint").alias("incident_count"))
    mean = sectors.agg(F.avg("incident_count")).scalar()
    hot = sectors.filter((F.col("incident_count") >= min_count)
                         & (F.col("incident_count") >= F.lit(mean_factor) * mean))
    work_root(history.sparkSession)
    hot = hot.checkpoint(eager=True)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)])
    probes = hot.select(F.col("geo_sector").alias("src"), F.explode(offsets).alias("o"),
                        "lat_grid", "lon_grid").select(
        "src", (F.col("lat_grid") + F.col("o.a")).alias("lat_grid"),
        (F.col("lon_grid") + F.col("o.b")).alias("lon_grid"))
    edges = probes.join(hot.select("lat_grid", "lon_grid", F.col("geo_sector").alias("dst")),
                        ["lat_grid", "lon_grid"]).select("src", "dst")
    comp = connected_components(hot.select(F.col("geo_sector").alias("v")), edges)
    out = hot.join(comp.withColumnRenamed("v", "geo_sector"), "geo_sector")
    regions = out.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("region_sectors"),
                                            F.sum("incident_count").cast("bigint")
                                            .alias("region_incidents"))
    return out.join(regions, "component").select(
        "geo_sector", "incident_count", F.col("component").alias("region_id"), "region_sectors",
        "region_incidents")


def _facing_links(nodes: DataFrame, eps_km: float) -> DataFrame:
    """Links (src, dst) between cells that share a side, as far as their outermost core points there show them."""
    links = None
    for step, axis in (("ci", "lat"), ("cj", "lon")):
        behind = nodes.select(*[(F.col(c) - 1 if c == step else F.col(c)).alias(c) for c in ("ci", "cj")],
                              F.col("node").alias("dst"), F.col(f"low_{axis}").alias("o"))
        facing = nodes.select("ci", "cj", F.col("node").alias("src"), F.col(f"high_{axis}").alias("p")).join(
            behind, ["ci", "cj"]).filter(haversine_km(
                F.col("p.lat"), F.col("p.lon"), F.col("o.lat"), F.col("o.lon")) <= F.lit(eps_km)).select("src", "dst")
        links = facing if links is None else links.unionByName(facing)
    return links


def density_clusters(points: DataFrame, eps_km: float = 0.2, min_pts: int = 10,
                     id_col: str = "id", lat_col: str = "latitude", lon_col: str = "longitude"
                     ) -> DataFrame:
    """(id, is_core, cluster_id) for every point (density clustering on a sphere)."""
    work_root(points.sparkSession)
    pts = points.select(F.col(id_col).alias("pid"), F.col(lat_col).alias("lat"),
                        F.col(lon_col).alias("lon"))
    max_abs_lat = pts.agg(F.max(F.abs("lat"))).first()[0] or 0.0
    # Cell side (degrees) so that the cell diagonal stays below eps everywhere;
    # longitude cells use the same angle and are never wider on the ground.
    side = 0.99 * eps_km / KM_PER_DEGREE / math.sqrt(2.0)
    # Cells a neighbour can lie in: latitude differs by at most eps along a
    # meridian; longitude by at most eps / cos(latitude) (with a 1-degree margin).
    reach_lat = math.ceil(eps_km / (side * KM_PER_DEGREE))
    cos_max = max(math.cos(math.radians(min(89.0, max_abs_lat + 1.0))), 1e-6)
    reach_lon = math.ceil(1.001 * eps_km / (side * KM_PER_DEGREE * cos_max))

    def cell(c):
        return F.floor(c / F.lit(side)).cast("long")

    pos = pts.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"), F.min("pid").alias("min_id")) \
        .withColumn("ci", cell(F.col("lat"))).withColumn("cj", cell(F.col("lon")))
    pos = pos.withColumn("pos_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    cells = pos.groupBy("ci", "cj").agg(F.sum("w").alias("cell_n"))
    pos = pos.join(cells, ["ci", "cj"])
    dense = pos.filter(F.col("cell_n") >= min_pts)
    sparse = pos.filter(F.col("cell_n") < min_pts)

    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                        for a in range(-reach_lat, reach_lat + 1)
                        for b in range(-reach_lon, reach_lon + 1)])

    def around(df: DataFrame) -> DataFrame:
        """Each row once per neighbouring cell (ci, cj replaced by the probed cell)."""
        return df.select("*", F.explode(offsets).alias("_o")).withColumn(
            "ci", F.col("ci") + F.col("_o.a")).withColumn("cj", F.col("cj") + F.col("_o.b")).drop("_o")

    other = pos.select("ci", "cj", F.col("pos_id").alias("o_id"), F.col("lat").alias("o_lat"),
                       F.col("lon").alias("o_lon"), F.col("w").alias("o_w"))
    probe = around(sparse.select("pos_id", "lat", "lon", "ci", "cj"))
    near = probe.join(other, ["ci", "cj"]).filter(
        haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon")) <= F.lit(eps_km))
    sparse_counts = near.groupBy("pos_id").agg(F.sum("o_w").alias("nbr"))
    core = dense.select("pos_id", F.lit(True).alias("is_core")).unionByName(
        sparse_counts.filter(F.col("nbr") >= min_pts).select("pos_id", F.lit(True).alias("is_core")))
    pos = pos.join(core, "pos_id", "left").withColumn("is_core", F.coalesce("is_core", F.lit(False)))
    pos = pos.checkpoint(eager=True)

    # Core links: within a cell all cores are linked.  Across cells, most are found by the points that face each
    # other; pairs of core points are only compared for cells that these leave in different clusters.
    cores = pos.filter("is_core")
    cell_node = F.concat_ws("_", F.col("ci").cast("string"), F.col("cj").cast("string"))
    cores = cores.withColumn("node", cell_node)
    nodes = cores.groupBy("node", "ci", "cj").agg(*[
        by(F.struct("lat", "lon"), c).alias(f"{name}_{c}") for c in ("lat", "lon")
        for name, by in (("low", F.min_by), ("high", F.max_by))]).checkpoint(eager=True)
    links = _facing_links(nodes, eps_km)
    found = connected_components(nodes.select(F.col("node").alias("v")), links).withColumnRenamed("v", "node")
    apart = nodes.select("node", "ci", "cj").join(found, "node").checkpoint(eager=True)
    beside = apart.select("ci", "cj", F.col("node").alias("dst"), F.col("component").alias("o_component"))
    open_pairs = around(apart).join(beside, ["ci", "cj"]).filter(F.col("component") < F.col("o_component")).select(
        "node", "dst")
    ends = cores.select(F.col("node").alias("dst"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    more = open_pairs.join(cores.select("node", "lat", "lon"), "node").join(ends, "dst").filter(haversine_km(
        F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon")) <= F.lit(eps_km)).select(
        F.col("node").alias("src"), "dst").distinct()
    comp = connected_components(nodes.select(F.col("node").alias("v")), links.unionByName(more))
    core_pts = cores.join(comp.withColumnRenamed("v", "node"), "node")
    cluster_ids = core_pts.groupBy("component").agg(F.min("min_id").alias("cluster_id"))
    core_pts = core_pts.join(cluster_ids, "component").select("pos_id", "cluster_id", "ci", "cj",
                                                             "lat", "lon")

    # Border points: nearest core point within eps (ties: smaller cluster id).
    non_core = pos.filter(~F.col("is_core")).select("pos_id", "lat", "lon", "ci", "cj")
    core_other = core_pts.select("ci", "cj", "cluster_id", F.col("lat").alias("o_lat"),
                                 F.col("lon").alias("o_lon"))
    d = haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    border = around(non_core).join(core_other, ["ci", "cj"]).withColumn("_d", d) \
        .filter(F.col("_d") <= F.lit(eps_km)).groupBy("pos_id").agg(
        F.min(F.struct("_d", "cluster_id")).alias("_best")).select(
        "pos_id", F.col("_best.cluster_id").alias("cluster_id"))
    assigned = core_pts.select("pos_id", "cluster_id").unionByName(border)
    labelled = pos.select("pos_id", "lat", "lon", "is_core").join(assigned, "pos_id", "left")
    return pts.join(labelled, ["lat", "lon"]).select(F.col("pid").alias("id"), "is_core",
                                                     "cluster_id")
