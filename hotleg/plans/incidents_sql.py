"""DuckDB reference queries for the jobs in :mod:`hotleg.plans.incidents`."""

from hotleg.plans.control_sql import SAFETY_COMMANDS_REPLAY
from hotleg.plans.scoring_sql import SCORED
from hotleg.plans.trends_sql import ALARMS

HAS_REACTOR_AND_TIME = "reactor_id IS NOT NULL AND isfinite(ts_epoch)"
TIME_ORDER_WINDOW = "WINDOW w AS (PARTITION BY reactor_id ORDER BY ts_epoch, seq)"

RISK_EPISODES = f"""
WITH marked AS (
    SELECT *, (lag(is_alert) OVER w AND ts_epoch - lag(ts_epoch) OVER w <= 30) IS NOT TRUE AS starts
    FROM ({SCORED}) WHERE {HAS_REACTOR_AND_TIME} {TIME_ORDER_WINDOW}),
numbered AS (SELECT *, sum(starts::INT) OVER w AS episode FROM marked {TIME_ORDER_WINDOW})
SELECT first(seq ORDER BY ts_epoch, seq) AS first_seq, reactor_id, min(ts_epoch) AS start_epoch,
       max(ts_epoch) AS end_epoch, count(*) AS events,
       count(*) FILTER (risk_level = 'CRITICAL') AS critical_events, max(score) AS peak_score,
       first(triggered_rules ORDER BY ts_epoch, seq) AS first_rules
FROM numbered WHERE is_alert GROUP BY reactor_id, episode
"""

RISK_LEVEL_TRANSITIONS = f"""
WITH steps AS (
    SELECT reactor_id, lag(risk_level) OVER w AS from_level, risk_level AS to_level,
           ts_epoch - lag(ts_epoch) OVER w AS dt
    FROM ({SCORED}) WHERE {HAS_REACTOR_AND_TIME} {TIME_ORDER_WINDOW})
SELECT reactor_id, from_level, to_level, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY reactor_id, from_level) AS probability
FROM steps WHERE dt > 0 AND dt <= 5 GROUP BY reactor_id, from_level, to_level
"""

ESCALATION_PROBABILITY = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    FROM ({RISK_LEVEL_TRANSITIONS}) WHERE from_level <> 'CRITICAL'),
walks AS (
    SELECT DISTINCT reactor_id, from_level, from_level AS level, 0 AS taken, 1::DOUBLE AS chance
    FROM steps
    UNION ALL
    SELECT w.reactor_id, w.from_level, to_level, taken + 1, sum(chance * probability)
    FROM walks w JOIN steps s ON s.reactor_id = w.reactor_id AND s.from_level = level
    WHERE taken < 90 GROUP BY ALL)
SELECT reactor_id, from_level, horizon,
       sum(if(level = 'CRITICAL' AND taken <= horizon, chance, 0)) AS critical_probability
FROM (SELECT *, unnest([30, 90])::BIGINT AS horizon FROM walks) GROUP BY ALL
"""

ALARM_FLOODS = f"""
WITH alarms AS MATERIALIZED ({ALARMS}),
loaded AS (
    SELECT a.seq, a.channel, reactor_id, a.ts_epoch, count(*) AS alarm_load
    FROM alarms a JOIN alarms b USING (reactor_id)
    WHERE b.ts_epoch > a.ts_epoch - 60 AND b.ts_epoch <= a.ts_epoch
    GROUP BY ALL HAVING alarm_load >= 10),
marked AS (SELECT *, ts_epoch - lag(ts_epoch) OVER w > 60 AS starts FROM loaded {TIME_ORDER_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (starts) OVER w AS flood FROM marked {TIME_ORDER_WINDOW})
SELECT min(seq) AS first_seq, reactor_id, min(ts_epoch) AS start_epoch, max(ts_epoch) AS end_epoch,
       count(*) AS alarms, max(alarm_load) AS peak_load
FROM numbered GROUP BY reactor_id, flood
"""

SITE_INCIDENT_CLUSTERS = f"""
WITH RECURSIVE episodes AS MATERIALIZED (
    FROM ({RISK_EPISODES}) LEFT JOIN reactors USING (reactor_id)),
links AS MATERIALIZED (
    SELECT a.first_seq AS near, b.first_seq AS far
    FROM episodes a JOIN episodes b
      ON a.start_epoch - b.end_epoch <= 120 AND b.start_epoch - a.end_epoch <= 120
    WHERE a.reactor_id = b.reactor_id OR a.site = b.site
       OR (a.grid_zone = b.grid_zone
           AND a.start_epoch <= b.end_epoch AND b.start_epoch <= a.end_epoch)),
reached AS (
    SELECT first_seq, first_seq AS other FROM episodes
    UNION
    SELECT first_seq, far FROM reached JOIN links ON other = near)
SELECT first_seq, reactor_id, cluster_id, count(*) OVER w AS cluster_episodes,
       count(DISTINCT reactor_id) OVER w AS cluster_reactors
FROM (SELECT first_seq, min(other) AS cluster_id FROM reached GROUP BY first_seq)
JOIN episodes USING (first_seq) WINDOW w AS (PARTITION BY cluster_id)
"""

FAULT_DETECTION_DELAY = f"""
WITH detections AS (
    SELECT 'score' AS detector, reactor_id, ts_epoch, seq, NULL AS action
    FROM ({SCORED}) WHERE is_alert
    UNION ALL SELECT 'trend', reactor_id, ts_epoch, seq, NULL FROM ({ALARMS})
    UNION ALL SELECT 'control', reactor_id, ts_epoch, seq, action
    FROM ({SAFETY_COMMANDS_REPLAY}) WHERE action <> 'NONE')
SELECT label_id, l.reactor_id, fault,
       min(ts_epoch - start_epoch) FILTER (detector = 'score') AS score_delay_s,
       min(ts_epoch - start_epoch) FILTER (detector = 'trend') AS trend_delay_s,
       min(ts_epoch - start_epoch) FILTER (detector = 'control') AS control_delay_s,
       first(action ORDER BY ts_epoch, seq) FILTER (detector = 'control') AS first_action
FROM fault_labels l LEFT JOIN detections d
  ON d.reactor_id = l.reactor_id AND ts_epoch >= start_epoch AND ts_epoch < end_epoch
WHERE l.reactor_id IS NOT NULL AND isfinite(start_epoch) AND isfinite(end_epoch)
  AND start_epoch < end_epoch
GROUP BY ALL
"""
