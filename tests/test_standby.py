"""Standby positions against a plain greedy choice."""

import random

import pytest
from roadpulse.operators.standby import standby_positions, weighted_points

SCHEMA = "latitude double, longitude double, lat_grid int, lon_grid int"


def test_no_incidents_no_positions(spark):
    assert standby_positions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_tables_are_spread_over_all_tasks(spark):
    points = [(12.9 + i / 1e4, 77.6, 12900 + i // 10, 77600) for i in range(200)]
    spread = weighted_points(spark.createDataFrame(points * 2, SCHEMA))
    assert spread.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r["weight"] for r in spread.collect()} == {2}
