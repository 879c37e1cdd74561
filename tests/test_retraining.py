"""Retraining of the closure model on confirmed outcomes."""

from datetime import datetime

from roadpulse.operators.feedback import confirmed_outcomes
from roadpulse.plans.service import record_feedback

SMALL = {"maxIter": 2, "maxDepth": 3, "maxBins": 64}


def test_newest_entry_decides(spark):
    # Made up for this test.
    entries = [("a", datetime(2025, 1, 2), 1, True), ("a", datetime(2025, 1, 1), 9, False),
               ("b", None, 7, True), ("b", datetime(2024, 1, 1), 2, False),
               ("c", datetime(2025, 1, 1), 3, False), ("c", datetime(2025, 1, 1), 4, True),
               ("d", None, 5, True), ("d", None, 6, False)]
    rows = spark.createDataFrame(entries, "incident_id string, recorded_at timestamp, log_offset long, "
                                          "actual_required_closure boolean")
    assert {tuple(r) for r in confirmed_outcomes(rows).collect()} == {
        ("a", True), ("b", False), ("c", True), ("d", False)}
