"""Published tables and markers: never stale, never half written."""

import time
import uuid

from roadpulse.operators.cleaning import CleaningConfig
from roadpulse.plans.history import IncidentPipeline
from roadpulse.session import list_dir, read_marker, source_fingerprint, work_path, write_marker


def test_changed_file_changes_the_fingerprint_on_any_file_system(spark):
    folder = work_path(spark, "test-fingerprint", uuid.uuid4().hex[:8])
    name = f"mount{uuid.uuid4().hex[:8]}"
    spark.range(3).write.parquet(f"{folder}/first")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{name}.link./data", f"file://{folder.removeprefix('file:')}")
    path = f"viewfs://{name}/data/first"
    before = source_fingerprint(spark, path)
    assert source_fingerprint(spark, path) == before
    time.sleep(0.01)
    spark.range(4).write.mode("append").parquet(path)
    assert source_fingerprint(spark, path) != before


def test_settings_are_part_of_the_key(spark, tiny):
    plain = IncidentPipeline.for_tables(spark, tiny)
    assert plain.key == IncidentPipeline.for_tables(spark, tiny).key
    other = IncidentPipeline.for_tables(spark, tiny, cleaning_config=CleaningConfig(default_priority="Medium"))
    earlier = IncidentPipeline.for_tables(spark, tiny, modified_before="2025-07-01T00:00:00Z")
    assert len({plain.key, other.key, earlier.key}) == 3


def test_markers_are_replaced_whole(spark):
    folder = work_path(spark, "test-markers", uuid.uuid4().hex[:8])
    write_marker(spark, f"{folder}/m", "one")
    write_marker(spark, f"{folder}/m", "two")
    assert read_marker(spark, f"{folder}/m") == "two"
    assert list_dir(spark, folder) == ["m"]
