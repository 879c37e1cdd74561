"""Readers and writers for the service's tables."""

from roadpulse.sources.tables import (
    FEEDBACK_LOG_SCHEMA,
    INCIDENT_EXPORT_SCHEMA,
    INCOMING_EVENT_SCHEMA,
    read_csv,
    read_feedback_log,
    read_incident_export,
    read_incoming_events,
    read_replan_requests,
    read_similarity_requests,
    table_path,
    write_csv,
)

__all__ = [
    "FEEDBACK_LOG_SCHEMA", "INCIDENT_EXPORT_SCHEMA", "INCOMING_EVENT_SCHEMA",
    "read_csv", "read_feedback_log", "read_incident_export", "read_incoming_events",
    "read_replan_requests", "read_similarity_requests", "table_path", "write_csv",
]
