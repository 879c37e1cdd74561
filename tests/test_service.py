import datetime as dt

from roadpulse.operators import feedback, timeseries
from roadpulse.sources.tables import FEEDBACK_LOG_SCHEMA


def test_feedback_repeats_and_rejects(spark):
    names = FEEDBACK_LOG_SCHEMA.names
    # Log entries made up for the test: a repeated append and two entries missing a field.
    rows = [
        (1, "f1", "2024-01-01T00:00:00.000001+00:00", " INC1 ", 0.7, True, 1.0, 2.0, None),
        (2, "f1", "2024-01-01T00:00:00.000001+00:00", " INC1 ", 0.7, True, 1.0, 2.0, None),
        (3, "f2", None, "INC2", None, False, None, None, '{"x": 1}'),
        (4, "f3", "2024-01-08 00:00:00", "INC3", 0.2, None, None, None, None),
    ]
    log = spark.createDataFrame(rows, FEEDBACK_LOG_SCHEMA)
    table, rejected = feedback.record_feedback(log)
    t = table.collect()
    assert [r.log_offset for r in t] == [1] and t[0].incident_id == "INC1"
    rej = {r.log_offset: r.missing for r in rejected.collect()}
    assert rej == {3: ["predicted_closure_probability"], 4: ["actual_required_closure"]}
    graded = feedback.grade_feedback(table).first()
    assert graded.hit and graded.eta_error_hours == -1.0
    assert len(names) == 9


def test_prior_counts_match_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("s1" if i % 3 else "s2", f"id{i}", base + dt.timedelta(hours=(i * 7) % 400))
            for i in range(120)]
    rows += [("s1", "dupA", base + dt.timedelta(hours=50)), ("s1", "dupB", base + dt.timedelta(hours=50))]
    df = spark.createDataFrame(rows, "station string, id string, start_datetime timestamp")
    got = {r.id: r.prior for r in timeseries.prior_counts(
        df, "station", "start_datetime", "id", 7 * timeseries.DAY_MICROS).collect()}
    for st, i, t in rows:
        want = sum(1 for s2, j, t2 in rows if s2 == st and t - dt.timedelta(days=7) <= t2 < t)
        assert got[i] == want, i


def test_bursts_match_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    gaps = [0, 10, 20, 30, 61, 5, 200, 31, 30, 1440, 0]
    t, rows = base, []
    for i, g in enumerate(gaps):
        t = t + dt.timedelta(minutes=g)
        rows.append((f"id{i:02d}", "Corridor A", t, i % 2 == 0))
    df = spark.createDataFrame(rows, "id string, corridor string, start_datetime timestamp, "
                                     "requires_road_closure boolean")
    got = sorted((r.first_id, r.incident_count) for r in
                 timeseries.corridor_incident_bursts(df).collect())
    assert got == [("id00", 4), ("id04", 2), ("id06", 1), ("id07", 2), ("id09", 2)]
