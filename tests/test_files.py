"""CSV and JSON files keep every value."""

import json

from pyspark.sql import functions as F

from roadpulse.operators import cleaning
from roadpulse.plans import jobs, service
from roadpulse.session import new_run_dir
from roadpulse.sources.tables import INCIDENT_EXPORT_SCHEMA, read_feedback_log, read_incident_export, write_csv


def test_csv_export_loses_nothing(spark):
    # Made-up export with every character that CSV treats in its own way.
    texts = [' a, "b" ', "back\\slash\\", "\\", 'x\\"y', "line\nbreak", "dos\r\nbreak", "old\rbreak", '"', "", None, "#c", "é漢"]
    names = INCIDENT_EXPORT_SCHEMA.names
    rows = [dict.fromkeys(names) | {"id": f"EV{i}", "veh_no": t, "corridor": t, "comment": t, "latitude": 12.9 + i / 7,
                                    "start_datetime": "2024-01-01T10:00:00.123456+05:30"} for i, t in enumerate(texts)]
    raw = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], INCIDENT_EXPORT_SCHEMA)
    path = new_run_dir(spark, "csv-test")
    write_csv(raw.select(*reversed(names)).repartition(3), path)
    kept = raw.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("veh_no", "corridor", "comment")})
    assert sorted(map(str, read_incident_export(spark, path, "csv").collect())) == sorted(map(str, kept.collect()))
    got = {r.id: r for r in jobs.clean_csv_export(spark, path).collect()}
    want = {r.id: r for r in cleaning.clean_incidents(kept).collect()}
    assert got == want and got["EV8"].corridor == "Unknown" and got["EV0"].start_datetime.microsecond == 123456


def test_new_feedback_keeps_its_keys_and_earlier_entries(spark):
    # Payloads made up for the test.
    good = {"incident_id": " EV1 ", "predicted_closure_probability": 0.1, "actual_required_closure": True}
    sent = [json.dumps(good | {"note": 'a "b"\n$1', "n": 1.5, "list": [1, {"x": None}], "none": None}, indent=1),
            json.dumps(good), json.dumps(good),
            json.dumps(good | {"feedback_id": "mine", "recorded_at": "2024-01-01 00:00:00"}),
            json.dumps({"incident_id": "EV2"}), "{}", "no json", None]
    payloads = spark.createDataFrame(list(enumerate(sent)), "log_offset bigint, payload string")
    log = new_run_dir(spark, "feedback-test")
    first = {r.log_offset: r for r in service.accept_feedback_payloads(payloads, log).collect()}
    assert sorted(first) == [0, 1, 2, 3] and len({r.feedback_id for r in first.values()}) == 4
    assert first[0].extra_keys == ["list", "n", "none", "note"]
    assert first[0].extra_values == ['[1,{"x":null}]', "1.5", "null", 'a "b"\n$1']
    assert first[1].incident_id == " EV1 " and first[1].extra_keys == [] and first[1].recorded_at is not None
    assert first[3].feedback_id == "mine" and first[3].recorded_at.year == 2024
    again = service.accept_feedback_payloads(payloads.filter("log_offset = 1"), log).collect()
    everything = read_feedback_log(spark, f"{log}/*", "json").collect()
    assert len(again) == 1 and len(everything) == 5
    assert {r.feedback_id for r in everything} == {r.feedback_id for r in [*first.values(), *again]}
    assert json.loads(next(r for r in everything if r.log_offset == 0).extra_json)["list"] == [1, {"x": None}]
