"""Explicit schemas and readers for the raw inputs.

Raw incident exports are read with an explicit schema in which every column
but the coordinates is text; parsing happens in the cleaning step, value by
value, so one bad cell never fails a file.  CSV exports are read all-text and
the coordinates are converted with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INCIDENT_TEXT_COLUMNS = [
    "id", "event_type", "event_cause", "priority", "status", "corridor", "police_station",
    "zone",
]
INCIDENT_TAIL_COLUMNS = [
    "requires_road_closure", "start_datetime", "closed_datetime", "end_datetime",
    "modified_datetime", "created_date", "resolved_datetime", "veh_type", "veh_no",
    "authenticated",
]
# Columns of the export that carry nothing usable and are dropped by cleaning.
DROPPED_COLUMNS = [
    "map_file", "meta_data", "comment", "direction", "route_path", "age_of_truck",
    "cargo_material", "reason_breakdown", "citizen_accident_id", "assigned_to_police_id",
    "client_id", "created_by_id", "last_modified_by_id", "closed_by_id", "resolved_by_id",
    "kgid", "gba_identifier",
]

INCIDENT_EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in INCIDENT_TEXT_COLUMNS]
    + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in INCIDENT_TAIL_COLUMNS + DROPPED_COLUMNS]
)

INCOMING_EVENT_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("event_key", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("event_cause", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("corridor", T.StringType()),
    T.StructField("police_station", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("start_datetime", T.StringType()),
])

FEEDBACK_LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("feedback_id", T.StringType()),
    T.StructField("recorded_at", T.StringType()),
    T.StructField("incident_id", T.StringType()),
    T.StructField("predicted_closure_probability", T.DoubleType()),
    T.StructField("actual_required_closure", T.BooleanType()),
    T.StructField("predicted_eta_hours", T.DoubleType()),
    T.StructField("actual_clearance_hours", T.DoubleType()),
    T.StructField("extra_json", T.StringType()),
])

SIMILARITY_REQUEST_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("event_cause", T.StringType()),
    T.StructField("corridor", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

REPLAN_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("incident_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Quotes are doubled, and white space and line breaks inside values stay as they are.
_CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_incident_export(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read a raw incident export, or several: Parquet, or CSV files with a header row.

    CSV columns are found by name, in any order; one that is missing is null.
    An empty field is null.  Files whose headers differ are refused.
    """
    if fmt == "csv":
        found = spark.read.options(**_CSV, multiLine=True, enforceSchema=False).csv(path)
        names = set(found.columns)
        texts = {f.name: F.nullif(f"`{f.name}`", F.lit("")) if f.name in names else F.lit(None).cast("string")
                 for f in INCIDENT_EXPORT_SCHEMA.fields}
        return found.select(*[texts[f.name].try_cast(f.dataType).alias(f.name)
                              for f in INCIDENT_EXPORT_SCHEMA.fields])
    return spark.read.schema(INCIDENT_EXPORT_SCHEMA).format("parquet").load(path)


def read_incoming_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INCOMING_EVENT_SCHEMA).parquet(path)


def read_feedback_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the feedback log; unknown payload keys stay as JSON text in extra_json."""
    if fmt == "json":
        return parse_feedback(spark.read.text(path)).drop("extras")
    return spark.read.schema(FEEDBACK_LOG_SCHEMA).parquet(path)


def parse_feedback(lines: DataFrame) -> DataFrame:
    """Feedback entries from JSON texts in column ``value``.

    Unknown keys are kept twice: as JSON text in extra_json, and in the map
    ``extras`` from key to value (texts without quotes, all else as JSON).
    A text that is no JSON object gives a row of nulls.
    """
    known = FEEDBACK_LOG_SCHEMA.names

    def unknown(value_type: str) -> Column:
        return F.map_filter(F.from_json("value", f"map<string,{value_type}>"), lambda k, _: ~k.isin(known))

    rows = lines.select(F.from_json("value", FEEDBACK_LOG_SCHEMA).alias("entry"), unknown("variant").alias("typed"),
                        F.transform_values(unknown("string"), lambda _, v: F.coalesce(v, F.lit("null"))).alias("extras"))
    extra_json = F.coalesce("entry.extra_json", F.when(F.size("typed") > 0, F.to_json("typed")))
    return rows.select(*[F.col(f"entry.{c}") for c in known if c != "extra_json"], extra_json.alias("extra_json"),
                       "extras")


def read_similarity_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SIMILARITY_REQUEST_SCHEMA).parquet(path)


def read_replan_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPLAN_REQUEST_SCHEMA).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header row, from which :func:`read_csv` restores every value.

    Only empty texts come back as null.
    """
    df.write.options(**_CSV, quoteAll=True, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote from a table of this schema."""
    rows = spark.read.schema(schema).options(**_CSV, multiLine=True).csv(path)
    return rows.withColumns({f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema.fields
                             if isinstance(f.dataType, T.StringType)})
