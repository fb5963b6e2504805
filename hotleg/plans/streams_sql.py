"""DuckDB reference queries for the final output of the jobs in :mod:`hotleg.plans.streams`."""

from hotleg.plans.control_sql import (
    CONTROL_SETTINGS,
    SCRAMS,
    STATUS_FEED,
    build_controller_cte,
)
from hotleg.plans.ingest_sql import DECODED, SENSOR_LIST
from hotleg.plans.reports_sql import unpivot_sensors, build_window_stats_query
from hotleg.plans.scoring_sql import (
    MEAN_SCORE,
    build_catalogue_scores_query,
    build_alert_routing_query,
    build_scoring_query,
    build_stats_report_query,
)
from hotleg.plans.trends_sql import BREACHES, build_analyser_ctes
from hotleg.schema import SENSORS

_TOPIC = f"({DECODED})"

DEDUPLICATED_READINGS = f"""
SELECT min(seq) AS seq, reactor_id, ts_epoch, {SENSOR_LIST}
FROM {_TOPIC} WHERE reactor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

LATEST_VALUES = f"""
SELECT reactor_id, sensor, value AS signal_value, ts_epoch, seq FROM ({unpivot_sensors(SENSORS)})
WHERE reactor_id IS NOT NULL AND isfinite(ts_epoch) AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY reactor_id, sensor ORDER BY ts_epoch DESC, seq DESC) = 1
"""

# The score history, excluding its wall-clock column.
MESSAGE_SCORES = f"""
SELECT seq, reactor_id, event_time, score, risk_level, triggered_rules, is_alert, pressure_mpa,
       temp_hot_c, radiation_usvh, flow_pct
FROM ({build_scoring_query(_TOPIC)})
"""

# Catalogue scores where at least one rule fired, excluding the version column.
FIRED_CATALOGUE_SCORES = build_catalogue_scores_query(_TOPIC)

RUNNING_STATS = f"""
WITH history AS MATERIALIZED ({build_scoring_query(_TOPIC)})
SELECT 'summary' AS section,
       unnest(['total_events', 'avg_score', 'max_score', 'min_score']) AS name,
       unnest([count(*), {MEAN_SCORE}, max(score), min(score)])::DOUBLE AS amount
FROM history
UNION ALL
SELECT 'level', risk_level, count(seq)
FROM (SELECT unnest(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL']) AS risk_level)
LEFT JOIN history USING (risk_level) GROUP BY risk_level
UNION ALL
SELECT 'rule', rule[2], count(*) FROM (SELECT unnest(fired) AS rule FROM history) GROUP BY rule
"""

TOPIC_REPORT = build_stats_report_query(build_scoring_query(_TOPIC), "seq")

TOPIC_WINDOWS = build_window_stats_query(_TOPIC)

# Closed windows, assuming no late rows are dropped (e.g. one micro-batch reads the whole topic).
CLOSED_WINDOWS = f"""
SELECT * FROM ({TOPIC_WINDOWS})
WHERE window_end + INTERVAL 5 SECONDS <= (SELECT max(event_time) FROM {_TOPIC})
"""

# Start times of windows that get a row after an earlier message moved the watermark past them.
WINDOWS_WITH_LATE_ROWS = f"""
SELECT DISTINCT epoch(event_time)::BIGINT // 30 * 30 AS second FROM {_TOPIC}
QUALIFY epoch(event_time)::BIGINT // 30 * 30 + 35 <= max(epoch(event_time)) OVER (ORDER BY seq)
"""

SLIDING_RISK = f"""
SELECT coalesce(site, 'UNKNOWN') AS site,
       make_timestamp((floor(ts_epoch)::BIGINT // 30 - back) * 30000000) AS window_start,
       make_timestamp((floor(ts_epoch)::BIGINT // 30 - back + 4) * 30000000) AS window_end,
       count(*) AS events, count(*) FILTER (is_alert) AS alert_events, max(score) AS max_score,
       avg(score) AS avg_score
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ({build_scoring_query(_TOPIC)}) WHERE event_time IS NOT NULL)
LEFT JOIN reactors USING (reactor_id) GROUP BY ALL
"""

TOPIC_ALERTS = f"{build_analyser_ctes(_TOPIC)} SELECT * FROM alerts"

BREACH_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER w + INTERVAL 30 SECONDS AS starts FROM {_TOPIC}
    WHERE reactor_id IS NOT NULL AND event_time IS NOT NULL AND {BREACHES} <> ''
    WINDOW w AS (PARTITION BY reactor_id ORDER BY event_time)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY reactor_id ORDER BY event_time) AS burst
    FROM marked)
SELECT reactor_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS events,
       min(pressure_mpa) FILTER (isfinite(pressure_mpa)) AS min_pressure,
       max(pressure_mpa) FILTER (isfinite(pressure_mpa)) AS max_pressure,
       max(temp_hot_c) FILTER (isfinite(temp_hot_c)) AS max_temp_hot
FROM numbered GROUP BY reactor_id, burst
"""

OUTAGES = """
SELECT msg_key, appended_at AS last_heard,
       lead(appended_at) OVER (PARTITION BY msg_key ORDER BY appended_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(appended_at) OVER ())) - epoch_us(appended_at)) / 1e6
           AS silent_s
FROM (SELECT DISTINCT msg_key, appended_at FROM telemetry_messages)
QUALIFY msg_key IS NOT NULL AND silent_s > 10
"""

TOPIC_COMMANDS = f"{build_controller_cte(_TOPIC)} SELECT * FROM commands"

STREAM_ACTIONS = f"{build_controller_cte(_TOPIC)} SELECT * FROM actions"

STREAM_STATUS = build_controller_cte(_TOPIC) + STATUS_FEED

# The streaming operator log. Message text is specified only for score lines.
STREAM_OPERATOR_LOG = f"""
SELECT seq, channel, reactor_id,
       row_number() OVER (PARTITION BY reactor_id ORDER BY seq, channel) AS line_no,
       strftime(event_time, '%H:%M:%S') AS clock_time, line AS message
FROM (SELECT seq, 'SCORE' AS channel, line FROM ({build_alert_routing_query(_TOPIC)})
      UNION ALL SELECT seq, channel, NULL FROM ({TOPIC_ALERTS})
      UNION ALL SELECT seq, 'COMMAND', NULL FROM ({TOPIC_COMMANDS}))
JOIN {_TOPIC} USING (seq)
"""

CURRENT_SETTINGS = f"""
SELECT reactor_id, command_id AS last_command_id, rods_out, boron, fault, safety_system,
       count(*) OVER w AS commands, count(*) FILTER (blocked) OVER w AS blocked_commands,
       count(*) FILTER (aborted) OVER w AS aborted_commands
FROM ({CONTROL_SETTINGS})
WINDOW w AS (PARTITION BY reactor_id) QUALIFY command_id = max(command_id) OVER w
"""

SCRAM_CONFIRMATIONS = f"""
SELECT command_id, c.reactor_id, c.ts_epoch, seq IS NOT NULL AS confirmed, seq AS confirming_seq,
       r.ts_epoch - c.ts_epoch AS delay_s
FROM ({SCRAMS}) c LEFT JOIN readings r
  ON r.reactor_id = c.reactor_id AND control_rods_out_pct <= 1
 AND r.ts_epoch - c.ts_epoch BETWEEN 0 AND 10
QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY r.ts_epoch, seq) = 1
"""

MONITOR_METRICS = f"""
WITH history AS MATERIALIZED ({MESSAGE_SCORES})
SELECT 'display' AS output_name, reactor_id, 'stream' AS mode, count(*) AS row_count,
       count(event_time) AS total
FROM history GROUP BY reactor_id
UNION ALL
SELECT 'scores', reactor_id, 'api', count(*), sum(score)::BIGINT FROM history GROUP BY reactor_id
UNION ALL
SELECT 'windows', reactor_id, 'api', count(*), sum(events_count)::BIGINT
FROM ({TOPIC_WINDOWS}) GROUP BY reactor_id
"""
