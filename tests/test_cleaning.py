from pyspark.sql import functions as F

from roadpulse.operators import cleaning, versions
from roadpulse.sources.tables import INCIDENT_EXPORT_SCHEMA


def raw_rows(spark, rows):
    """Made-up export rows: dicts over the export schema, other fields null."""
    names = INCIDENT_EXPORT_SCHEMA.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                 INCIDENT_EXPORT_SCHEMA)


def test_priority_mode_tie_takes_smallest(spark):
    df = raw_rows(spark, [{"id": "a", "priority": "Low "}, {"id": "b", "priority": "High"},
                          {"id": "c", "priority": None}])
    r = cleaning.priority_mode(df).first()
    assert (r.fill_value, r.mode_count, r.nonnull_rows, r.null_rows) == ("High", 1, 2, 1)


def test_priority_mode_ignores_nulls_however_many(spark):
    df = raw_rows(spark, [{"id": str(i), "priority": p} for i, p in enumerate(["Low", "Low", None, None, None])])
    assert cleaning.priority_mode(df).first().fill_value == "Low"


def test_priority_mode_all_null_defaults_high(spark):
    df = raw_rows(spark, [{"id": "a"}, {"id": "b"}])
    assert cleaning.priority_mode(df).first().fill_value == "High"


def test_clean_keeps_rows_and_applies_rules(spark):
    df = raw_rows(spark, [
        {"id": "a", "event_cause": " Vehicle_Breakdown\t", "priority": None, "latitude": 12.9,
         "longitude": 77.5, "requires_road_closure": " yes ",
         "start_datetime": "2024-01-01 00:00:00", "closed_datetime": "2024-01-02 00:00:00"},
        {"id": "a", "event_cause": None, "priority": "Low", "latitude": 0.0, "longitude": 77.5,
         "requires_road_closure": "no", "start_datetime": "2024-01-01T00:00:00Z",
         "closed_datetime": "2024-01-02T00:00:01Z"},
        {"id": "b", "priority": "Low", "requires_road_closure": None,
         "start_datetime": "bad", "closed_datetime": "2024-01-01 00:00:00"},
    ])
    out = {r.id + str(i): r for i, r in enumerate(cleaning.clean_incidents(df).collect())}
    rows = list(out.values())
    assert len(rows) == 3
    first = [r for r in rows if r.event_cause == "vehicle_breakdown"][0]
    assert first.priority == "Low"  # commonest cleaned priority fills the gap
    assert first.corridor == "Unknown" and first.coords_valid and first.requires_road_closure
    assert first.clearance_time_hr == 24.0 and first.has_valid_clearance
    long_tail = [r for r in rows if r.event_cause is None and r.id == "a"][0]
    assert long_tail.clearance_time_hr is None and long_tail.clearance_time_excluded_long_tail
    assert not long_tail.coords_valid
    bad = [r for r in rows if r.id == "b"][0]
    assert not bad.has_valid_start and not bad.has_valid_clearance
    assert not bad.clearance_time_excluded_long_tail and not bad.requires_road_closure


def test_quarantine_reasons_in_order(spark):
    df = raw_rows(spark, [
        {"id": "a", "event_cause": " ", "start_datetime": "x", "requires_road_closure": "maybe"},
        {"id": "b", "event_cause": "accident", "start_datetime": "2024-01-01 00:00:00",
         "latitude": 12.9, "longitude": 77.5, "requires_road_closure": "False"},
    ])
    bad, good = cleaning.split_quarantine(df)
    r = bad.first()
    assert r.id == "a"
    assert r.reasons == ["missing_cause", "bad_start_time", "bad_coordinates",
                         "unknown_closure_label"]
    assert [x.id for x in good.collect()] == ["b"]


def test_current_state_latest_version_and_idempotent(spark):
    df = raw_rows(spark, [
        {"id": "a", "status": "active", "modified_datetime": "2024-01-01 00:00:00"},
        {"id": "a", "status": "closed", "modified_datetime": "2024-01-02 00:00:00"},
        {"id": "a", "status": "closed", "modified_datetime": "2024-01-02 00:00:00"},
        {"id": "b", "status": "active", "modified_datetime": None},
    ])
    cleaned = cleaning.clean_incidents(df)
    cur = {r.id: r for r in versions.current_state(cleaned).collect()}
    assert cur["a"].status == "closed" and cur["a"].version_count == 2 and cur["a"].row_count == 3
    twice = versions.current_state(cleaned.unionByName(cleaned)).collect()
    assert {r.id: r.status for r in twice} == {"a": "closed", "b": "active"}
    hist = versions.version_history(cleaned).orderBy("id", "version_no").collect()
    a = [h for h in hist if h.id == "a"]
    assert [h.status for h in a] == ["active", "closed"]
    assert a[0].valid_to == a[1].valid_from and a[1].is_current and not a[0].is_current


def test_export_duplicates(spark):
    df = raw_rows(spark, [{"id": "a", "status": "active"}, {"id": "a", "status": "active"},
                          {"id": "a", "status": " closed"}, {"id": "b", "status": "x"}])
    r = versions.export_duplicates(df).collect()
    assert len(r) == 1
    assert (r[0].row_count, r[0].distinct_versions, r[0].exact_repeats, r[0].status_changed) == \
        (3, 2, 1, True)


def test_odd_tables_clean_without_dropping(spark, odd):
    from roadpulse.sources.tables import read_incident_export, table_path
    raw = read_incident_export(spark, table_path(odd, "incidents"))
    assert cleaning.clean_incidents(raw).count() == raw.count()
    assert cleaning.clean_incidents(raw).filter(F.col("priority").isNull()).count() == 0


def test_cleaning_scan_reads_only_needed_columns(spark, tiny):
    from roadpulse.sources.tables import DROPPED_COLUMNS, read_incident_export, table_path
    raw = read_incident_export(spark, table_path(tiny, "incidents"))
    plan = cleaning.clean_incidents(raw)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        for c in DROPPED_COLUMNS:
            assert f"{c}:" not in line, c
