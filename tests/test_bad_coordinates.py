"""One unusable coordinate neither stops a job nor makes up neighbours."""

import math
from roadpulse.operators.features import add_spatial_features

BAD = [None, math.nan, math.inf, -math.inf, 3_000_000.0]


def test_unusable_coordinates_take_the_default_cell(spark):
    rows = spark.createDataFrame([(x, 77.6) for x in BAD] + [(12.9, x) for x in BAD] + [(-1000.0, 0.0)],
                                 "latitude double, longitude double")
    assert [r["geo_sector"] for r in add_spatial_features(rows).collect()] == (
        ["12970_77600"] * 5 + ["12900_77590"] * 5 + ["-1000000_0"])
