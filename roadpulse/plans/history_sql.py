"""Independent SQL (DuckDB dialect) for the history build and its reports.

An independent statement of what the Spark jobs compute, written directly
from the rules rather than from the Spark code, over tables registered as
views under their names (``incidents``, ``feedback_log``, ...).  The test
suite runs it with DuckDB and compares the results with the Spark jobs.
Each constant is a complete query whose name says what it computes.
"""

# Unicode white space stripped from both ends of text values.
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?$"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(col: str) -> str:
    s = _trim(col)

    def part(i: int) -> str:
        return f"regexp_extract({s}, '{_TIME}', {i})"

    off = part(8)
    off_min = (f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE "
               f"(CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END)")
    micros = f"CAST(rpad(substr({part(7)}, 1, 6), 6, '0') AS BIGINT)"
    base = (f"try(make_timestamp(CAST({part(1)} AS BIGINT), CAST({part(2)} AS BIGINT), "
            f"CAST({part(3)} AS BIGINT), CAST({part(4)} AS BIGINT), CAST({part(5)} AS BIGINT), "
            f"CAST({part(6)} AS DOUBLE)))")
    return (f"(CASE WHEN regexp_matches({s}, '{_TIME}') AND CAST({part(6)} AS INTEGER) < 60 "
            f"THEN {base} + to_microseconds({micros}) - to_minutes({off_min}) END)")


HISTORY_CTE = f"""
WITH raw AS (SELECT * FROM incidents),
fill AS (
  SELECT coalesce((SELECT p FROM (SELECT {_trim('priority')} AS p, count(*) AS n FROM raw
                   WHERE priority IS NOT NULL GROUP BY 1) ORDER BY n DESC, p ASC LIMIT 1),
                  'High') AS fill_value
),
cleaned AS (
  SELECT id,
    {_trim('event_type')} AS event_type,
    lower({_trim('event_cause')}) AS event_cause,
    coalesce({_trim('priority')}, (SELECT fill_value FROM fill)) AS priority,
    {_trim('status')} AS status,
    coalesce({_trim('corridor')}, 'Unknown') AS corridor,
    coalesce({_trim('police_station')}, 'Unknown') AS police_station,
    coalesce({_trim('zone')}, 'Unknown') AS zone,
    latitude, longitude,
    coalesce(lower({_trim('requires_road_closure')}) IN ('true', '1', 'yes'), false)
      AS requires_road_closure,
    {_ts('start_datetime')} AS start_datetime,
    {_ts('closed_datetime')} AS closed_datetime,
    {_ts('end_datetime')} AS end_datetime,
    {_ts('modified_datetime')} AS modified_datetime,
    {_ts('created_date')} AS created_date,
    {_ts('resolved_datetime')} AS resolved_datetime,
    {_trim('veh_type')} AS veh_type, veh_no, {_trim('authenticated')} AS authenticated,
    coalesce(latitude BETWEEN 12.4 AND 13.6 AND longitude BETWEEN 77.0 AND 78.2, false)
      AS coords_valid
  FROM raw
),
labelled AS (
  SELECT *, start_datetime IS NOT NULL AS has_valid_start,
    (epoch_us(closed_datetime) - epoch_us(start_datetime)) / 3.6e9 AS _h
  FROM cleaned
),
cleaned_full AS (
  SELECT * EXCLUDE (_h),
    CASE WHEN _h > 0 AND _h <= 24 THEN _h END AS clearance_time_hr,
    coalesce(_h > 0 AND _h <= 24, false) AS has_valid_clearance,
    coalesce(_h > 24, false) AS clearance_time_excluded_long_tail
  FROM labelled
),
versions AS (
  SELECT *, count(*) AS _rows FROM cleaned_full GROUP BY ALL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS version_count,
    sum(_rows) OVER (PARTITION BY id) AS row_count,
    row_number() OVER (PARTITION BY id ORDER BY modified_datetime DESC NULLS LAST,
      created_date DESC NULLS LAST, status DESC NULLS LAST, closed_datetime DESC NULLS LAST,
      priority DESC NULLS LAST, event_type DESC NULLS LAST, event_cause DESC NULLS LAST,
      corridor DESC NULLS LAST, police_station DESC NULLS LAST, zone DESC NULLS LAST,
      CAST(latitude AS VARCHAR) DESC NULLS LAST, CAST(longitude AS VARCHAR) DESC NULLS LAST,
      CAST(requires_road_closure AS VARCHAR) DESC NULLS LAST,
      CAST(start_datetime AS VARCHAR) DESC NULLS LAST, veh_type DESC NULLS LAST,
      CAST(clearance_time_hr AS VARCHAR) DESC NULLS LAST) AS _rn
  FROM versions
),
current_state AS (SELECT * EXCLUDE (_rn, _rows) FROM ranked WHERE _rn = 1),
base AS (
  SELECT *,
    CAST(hour(start_datetime) AS INTEGER) AS hour,
    CAST(isodow(start_datetime) - 1 AS INTEGER) AS weekday,
    CAST(month(start_datetime) AS INTEGER) AS month,
    CAST(round_even(coalesce(latitude, 12.97) * 1000, 0) AS INTEGER) AS lat_grid,
    CAST(round_even(coalesce(longitude, 77.59) * 1000, 0) AS INTEGER) AS lon_grid
  FROM current_state WHERE has_valid_start
),
keyed AS (
  SELECT *,
    CASE WHEN weekday IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour IN (8, 9, 10, 18, 19, 20) THEN 1 ELSE 0 END AS is_rush_hour,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
    weekday * 24 + hour AS time_index,
    CAST(lat_grid AS VARCHAR) || '_' || CAST(lon_grid AS VARCHAR) AS geo_sector,
    CAST(requires_road_closure AS INTEGER) AS y
  FROM base
),
crossed AS (
  SELECT *,
    CAST(is_rush_hour AS VARCHAR) || '_' || CAST(weekday AS VARCHAR) AS rush_X_weekday,
    coalesce(event_cause, '<NA>') || '_' || corridor AS cause_X_corridor,
    CAST(is_rush_hour AS VARCHAR) || '_' || zone AS rush_X_zone,
    priority || '_' || coalesce(event_cause, '<NA>') AS priority_X_cause
  FROM keyed
),
g AS (SELECT avg(y) AS g FROM crossed),
freq AS (
  SELECT *,
    coalesce(count(*) OVER (PARTITION BY corridor) / count(corridor) OVER (), 0) AS corridor_freq,
    count(*) OVER (PARTITION BY police_station) / count(police_station) OVER () AS station_freq,
    count(*) OVER (PARTITION BY zone) / count(zone) OVER () AS zone_freq,
    CASE WHEN event_cause IS NULL THEN 0.0
      ELSE count(*) OVER (PARTITION BY event_cause) / count(event_cause) OVER () END AS cause_freq,
    count(*) OVER (PARTITION BY geo_sector) / count(geo_sector) OVER () AS geo_freq,
    count(*) OVER (PARTITION BY cause_X_corridor) / count(cause_X_corridor) OVER ()
      AS cause_corridor_freq,
    count(*) OVER (PARTITION BY rush_X_zone) / count(rush_X_zone) OVER () AS rush_zone_freq,
    count(*) OVER (PARTITION BY priority_X_cause) / count(priority_X_cause) OVER ()
      AS priority_cause_freq,
    CASE WHEN event_cause IS NULL THEN (SELECT g FROM g) ELSE
      (sum(y) OVER (PARTITION BY event_cause) + 12 * (SELECT g FROM g))
      / (count(*) OVER (PARTITION BY event_cause) + 12) END AS cause_closure_rate,
    (sum(y) OVER (PARTITION BY corridor) + 12 * (SELECT g FROM g))
      / (count(*) OVER (PARTITION BY corridor) + 12) AS corridor_closure_rate,
    (sum(y) OVER (PARTITION BY geo_sector) + 12 * (SELECT g FROM g))
      / (count(*) OVER (PARTITION BY geo_sector) + 12) AS geo_closure_rate,
    (sum(y) OVER (PARTITION BY cause_X_corridor) + 12 * (SELECT g FROM g))
      / (count(*) OVER (PARTITION BY cause_X_corridor) + 12) AS cause_corridor_closure_rate,
    (sum(y) OVER (PARTITION BY priority_X_cause) + 12 * (SELECT g FROM g))
      / (count(*) OVER (PARTITION BY priority_X_cause) + 12) AS priority_cause_closure_rate
  FROM crossed
),
hot AS (
  SELECT *, 0.4 * cause_corridor_closure_rate + 0.4 * geo_closure_rate
    + 0.2 * priority_cause_closure_rate AS raw_hotspot FROM freq
),
m AS (SELECT CASE WHEN max(raw_hotspot) > 0 THEN max(raw_hotspot) ELSE 1.0 END AS m FROM hot),
history AS (
  SELECT *,
    round_even(raw_hotspot / (SELECT m FROM m)
      * (CASE WHEN upper(priority) = 'HIGH' THEN 2.0 ELSE 1.0 END) * 100 * 10, 0) / 10
      AS impact_score,
    round_even(raw_hotspot / (SELECT m FROM m) * 10 * 100, 0) / 100 AS hotspot_score
  FROM hot
)
"""

PRIORITY_FILL_SQL = HISTORY_CTE + f"""
SELECT (SELECT fill_value FROM fill) AS fill_value,
  count(*) FILTER (WHERE {_trim('priority')} = (SELECT fill_value FROM fill)) AS mode_count,
  count(priority) AS nonnull_rows, count(*) - count(priority) AS null_rows
FROM raw
"""

CLEARANCE_LABELS_SQL = HISTORY_CTE + """
SELECT id, start_datetime, closed_datetime, clearance_time_hr, has_valid_clearance,
  clearance_time_excluded_long_tail
FROM cleaned_full
"""

CLEANING_HEALTH_SQL = HISTORY_CTE + """
SELECT (SELECT count(*) FROM raw) AS raw_rows,
  (SELECT count(*) FROM cleaned_full) AS cleaned_rows,
  (SELECT count(*) FROM cleaned_full WHERE has_valid_start) AS valid_start_rows,
  (SELECT count(*) FROM cleaned_full WHERE has_valid_clearance) AS valid_clearance_rows,
  (SELECT count(*) FROM cleaned_full WHERE coords_valid) AS valid_coordinate_rows,
  (SELECT count(DISTINCT id) FROM raw) AS distinct_ids,
  (SELECT count(*) FROM current_state WHERE has_valid_start) AS history_rows
"""

CURRENT_STATE_SQL = HISTORY_CTE + """
SELECT id, event_type, event_cause, priority, status, corridor, police_station, zone, latitude,
  longitude, requires_road_closure, start_datetime, closed_datetime, modified_datetime,
  created_date, veh_type, coords_valid, has_valid_start, clearance_time_hr, has_valid_clearance,
  clearance_time_excluded_long_tail, version_count, row_count
FROM current_state
"""

HISTORY_FEATURES_SQL = HISTORY_CTE + """
SELECT id, event_type, event_cause, priority, status, corridor, police_station, zone, latitude,
  longitude, requires_road_closure, start_datetime, clearance_time_hr, coords_valid, hour, weekday,
  month, is_weekend, is_rush_hour, hour_sin, hour_cos, weekday_sin, weekday_cos, time_index,
  lat_grid, lon_grid, geo_sector, rush_X_weekday, cause_X_corridor, rush_X_zone, priority_X_cause,
  corridor_freq, station_freq, zone_freq, cause_freq, geo_freq, cause_corridor_freq,
  rush_zone_freq, priority_cause_freq, cause_closure_rate, corridor_closure_rate,
  geo_closure_rate, cause_corridor_closure_rate, priority_cause_closure_rate, impact_score,
  hotspot_score
FROM history
"""

INCIDENT_HOTSPOTS_SQL = HISTORY_CTE + """
, dims AS (
  SELECT 'corridor' AS dimension, corridor AS value, y, impact_score FROM history
  UNION ALL SELECT 'zone', zone, y, impact_score FROM history
  UNION ALL SELECT 'police_station', police_station, y, impact_score FROM history
  UNION ALL SELECT 'event_cause', event_cause, y, impact_score FROM history
), agg AS (
  SELECT dimension, value, count(*) AS incident_count,
    round_even(avg(y) * 100 * 10, 0) / 10 AS closure_rate,
    round_even(avg(impact_score) * 10, 0) / 10 AS avg_impact
  FROM dims WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT dimension, CAST(rank AS INTEGER) AS rank, value, incident_count, closure_rate, avg_impact
FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY incident_count DESC,
      value ASC) AS rank FROM agg)
WHERE rank <= 15
"""

DASHBOARD_KPIS_SQL = HISTORY_CTE + """
SELECT CAST(count(*) AS INTEGER) AS recent_rows,
  CAST(count(*) FILTER (WHERE status = 'active') AS INTEGER) AS active_count,
  CAST(count(*) FILTER (WHERE impact_score >= 50) AS INTEGER) AS high_impact_count
FROM (SELECT * FROM history ORDER BY start_datetime DESC, id ASC LIMIT 12)
"""

RISK_BADGES_SQL = HISTORY_CTE + """
SELECT id, impact_score,
  CASE WHEN coalesce(impact_score, 0) <= 25 THEN 'Low' WHEN coalesce(impact_score, 0) <= 50
    THEN 'Medium' WHEN coalesce(impact_score, 0) <= 75 THEN 'High' ELSE 'Critical' END AS badge,
  CASE WHEN coalesce(impact_score, 0) >= 75 THEN 'critical' WHEN coalesce(impact_score, 0) >= 50
    THEN 'high' WHEN coalesce(impact_score, 0) >= 25 THEN 'medium' ELSE 'low' END AS map_band
FROM history
"""

HOTSPOT_CUBE_SQL = HISTORY_CTE + """
SELECT CAST(3 - (grouping(corridor) + grouping(zone) + grouping(police_station)) AS INTEGER)
    AS level, corridor, zone, police_station, count(*) AS incident_count,
  sum(y) AS closure_count, sum(y) / count(*) AS closure_rate
FROM history GROUP BY ROLLUP (corridor, zone, police_station)
"""

WEEKDAY_HOUR_PROFILE_SQL = HISTORY_CTE + """
, cells AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
            FROM range(7) t(w), range(24) u(h))
SELECT c.weekday, c.hour, c.weekday * 24 + c.hour AS time_index,
  count(h.id) AS incident_count, coalesce(sum(h.y), 0) AS closure_count,
  avg(h.clearance_time_hr) AS mean_clearance_hr
FROM cells c LEFT JOIN history h ON h.weekday = c.weekday AND h.hour = c.hour
GROUP BY 1, 2
"""

PLANNED_VS_UNPLANNED_SQL = HISTORY_CTE + """
SELECT event_type, count(*) AS incident_count, avg(y) AS closure_rate,
  avg(impact_score) AS mean_impact, avg(clearance_time_hr) AS mean_clearance_hr,
  count(*) FILTER (WHERE clearance_time_excluded_long_tail) AS long_tail_count
FROM history GROUP BY event_type
"""

CLEARANCE_PERCENTILES_SQL = HISTORY_CTE + """
SELECT event_cause, count(*) AS n, avg(clearance_time_hr) AS mean_hr,
  quantile_cont(clearance_time_hr, 0.5) AS median_hr,
  quantile_cont(clearance_time_hr, 0.9) AS p90_hr
FROM history WHERE clearance_time_hr IS NOT NULL AND event_cause IS NOT NULL
GROUP BY event_cause
"""

STATION_ROLLING_WORKLOAD_SQL = HISTORY_CTE + """
SELECT id, police_station, start_datetime,
  count(*) OVER (PARTITION BY police_station ORDER BY start_datetime
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)
  - count(*) OVER (PARTITION BY police_station ORDER BY start_datetime
    RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS prior_7d_count
FROM history
"""

LONG_TAIL_AUDIT_SQL = HISTORY_CTE + """
, h AS (SELECT police_station,
          (epoch_us(closed_datetime) - epoch_us(start_datetime)) / 3.6e9 AS h
        FROM current_state WHERE start_datetime IS NOT NULL AND closed_datetime IS NOT NULL)
SELECT police_station, count(*) AS with_close, count(*) FILTER (WHERE h <= 0) AS non_positive,
  count(*) FILTER (WHERE h > 0 AND h <= 24) AS valid, count(*) FILTER (WHERE h = 24) AS exactly_24h,
  count(*) FILTER (WHERE h > 24) AS long_tail,
  count(*) FILTER (WHERE h > 24) / count(*) AS long_tail_share
FROM h GROUP BY police_station
"""

EXPORT_DUPLICATES_SQL = HISTORY_CTE + f"""
, d AS (SELECT id, count(*) AS n, count(DISTINCT {_trim('status')}) AS st
        FROM (SELECT * FROM raw GROUP BY ALL) GROUP BY id),
r AS (SELECT id, count(*) AS row_count FROM raw GROUP BY id HAVING count(*) > 1)
SELECT r.id, r.row_count, d.n AS distinct_versions, r.row_count - d.n AS exact_repeats,
  d.st > 1 AS status_changed
FROM r JOIN d USING (id)
"""

CAUSE_CORRIDOR_MATRIX_SQL = HISTORY_CTE + """
SELECT event_cause, corridor, count(*) AS incident_count, sum(y) AS closure_count,
  sum(y) / count(*) AS closure_rate, first(cause_corridor_closure_rate) AS smoothed_rate
FROM history WHERE event_cause IS NOT NULL GROUP BY 1, 2
"""

GEO_SECTOR_HEATMAP_SQL = HISTORY_CTE + """
SELECT geo_sector, first(lat_grid) AS lat_grid, first(lon_grid) AS lon_grid,
  count(*) AS incident_count, sum(y) AS closure_count,
  count(*) / (SELECT count(*) FROM history) AS share, first(geo_closure_rate) AS smoothed_rate
FROM history GROUP BY geo_sector
"""

ACTION_CARDS_SQL = HISTORY_CTE + """
, c AS (
  SELECT id, impact_score AS impact, hotspot_score AS hot, priority,
    coalesce(lower(event_cause), '') AS c,
    round_even(cause_closure_rate * 10000, 0) / 10000 AS p
  FROM history
), e AS (
  SELECT *, CASE WHEN c IN ('vip_movement', 'public_event', 'protest', 'construction',
    'tree_fall') THEN greatest(p, 0.45) ELSE p END AS e FROM c
)
SELECT id, e AS effective_probability,
  CAST(least(12, 2 + floor(impact / 15) + CASE WHEN e >= 0.5 THEN 3 WHEN e >= 0.25 THEN 1
    ELSE 0 END) AS INTEGER) AS manpower,
  CASE WHEN c IN ('vip_movement', 'protest') OR e >= 0.5 THEN 'heavy' WHEN e >= 0.2 THEN 'standard'
    WHEN e >= 0.05 THEN 'light' ELSE 'none' END AS barricade_level,
  CASE WHEN c IN ('vip_movement', 'protest') OR e >= 0.6 THEN 'full_closure_diversion'
    WHEN e >= 0.3 OR hot >= 70 THEN 'corridor_diversion' WHEN e >= 0.1 THEN 'local_reroute'
    ELSE 'none' END AS diversion_severity,
  CASE WHEN c IN ('vip_movement', 'protest') OR impact >= 70 THEN 'senior_command'
    WHEN impact >= 45 OR lower(priority) = 'high' THEN 'traffic_control_room'
    WHEN impact >= 20 THEN 'shift_supervisor' ELSE 'field_team' END AS escalation_level
FROM e
"""

RECORD_FEEDBACK_SQL = f"""
WITH acc AS (
  SELECT * FROM feedback_log WHERE incident_id IS NOT NULL
    AND predicted_closure_probability IS NOT NULL AND actual_required_closure IS NOT NULL
), firsts AS (
  SELECT min(log_offset) AS log_offset, feedback_id, recorded_at, incident_id,
    predicted_closure_probability, actual_required_closure, predicted_eta_hours,
    actual_clearance_hours, extra_json
  FROM acc GROUP BY ALL
)
SELECT log_offset, feedback_id, {_ts('recorded_at')} AS recorded_at,
  {_trim('incident_id')} AS incident_id, predicted_closure_probability, actual_required_closure,
  predicted_eta_hours, actual_clearance_hours, extra_json
FROM firsts
"""

FEEDBACK_CALIBRATION_SQL = f"""
WITH fb AS ({RECORD_FEEDBACK_SQL}),
b AS (SELECT CAST(least(floor(predicted_closure_probability * 10), 9) AS INTEGER) AS bin,
        predicted_closure_probability AS p, actual_required_closure AS y
      FROM fb WHERE predicted_closure_probability BETWEEN 0 AND 1)
SELECT CAST(r.bin AS INTEGER) AS bin, count(b.p) AS entries, avg(b.p) AS mean_predicted,
  avg(CAST(b.y AS INTEGER)) AS observed_rate
FROM (SELECT range AS bin FROM range(10)) r LEFT JOIN b ON b.bin = r.bin GROUP BY r.bin
"""

VALIDATE_EVENTS_SQL = """
SELECT delivery_id, event_key,
  event_cause IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS accepted,
  list_filter([CASE WHEN event_cause IS NULL THEN 'event_cause' END,
               CASE WHEN latitude IS NULL THEN 'latitude' END,
               CASE WHEN longitude IS NULL THEN 'longitude' END], lambda x: x IS NOT NULL) AS missing
FROM incoming_events
"""

# Query name -> SQL statement of its result, for every job stated here.
JOB_SQL = {
    "priority_mode_imputation": PRIORITY_FILL_SQL,
    "clearance_time_labels": CLEARANCE_LABELS_SQL,
    "cleaning_health_counts": CLEANING_HEALTH_SQL,
    "incident_current_state": CURRENT_STATE_SQL,
    "build_incident_history": HISTORY_FEATURES_SQL,
    "incident_hotspots": INCIDENT_HOTSPOTS_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "risk_badges": RISK_BADGES_SQL,
    "hotspot_grouping_cube": HOTSPOT_CUBE_SQL,
    "weekday_hour_profile": WEEKDAY_HOUR_PROFILE_SQL,
    "planned_vs_unplanned_summary": PLANNED_VS_UNPLANNED_SQL,
    "clearance_percentiles_by_cause": CLEARANCE_PERCENTILES_SQL,
    "station_rolling_workload": STATION_ROLLING_WORKLOAD_SQL,
    "long_tail_clearance_audit": LONG_TAIL_AUDIT_SQL,
    "export_duplicate_report": EXPORT_DUPLICATES_SQL,
    "cause_corridor_closure_matrix": CAUSE_CORRIDOR_MATRIX_SQL,
    "geo_sector_heatmap": GEO_SECTOR_HEATMAP_SQL,
    "action_cards": ACTION_CARDS_SQL,
    "record_feedback": RECORD_FEEDBACK_SQL,
    "feedback_calibration_bins": FEEDBACK_CALIBRATION_SQL,
    "validate_event_payloads": VALIDATE_EVENTS_SQL,
}
