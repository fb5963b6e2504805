"""DuckDB reference queries for the jobs in :mod:`hotleg.plans.scoring`.

The thresholds are intentionally duplicated here so that an error in the rule table fails a test.
"""

from hotleg.plans.ingest_sql import IS_VALID_EPOCH, nan_to_null, json_number, with_body
from hotleg.schema import SCORED_SENSORS, SENSORS


def risk_level_sql(score: str) -> str:
    """Build a SQL expression that maps ``score`` to a risk level."""
    return f"""CASE WHEN {score} <= 20 THEN 'LOW' WHEN {score} <= 40 THEN 'MEDIUM'
                    WHEN {score} <= 70 THEN 'HIGH' ELSE 'CRITICAL' END"""


def build_scoring_query(source: str) -> str:
    """Build a query that scores ``source`` against the standard rules.

    Adds ``fired``, a list of (rule number, rule ID, points), and the score columns derived from it.
    """
    return f"""
    SELECT *, coalesce(list_sum([rule[3] FOR rule IN fired]), 0)::BIGINT AS score,
           {risk_level_sql("score")} AS risk_level, score > 40 AS is_alert,
           coalesce(array_to_string([rule[2] FOR rule IN fired], ','), '') AS triggered_rules
    FROM (SELECT *, [rule FOR rule IN [
        CASE WHEN {nan_to_null("pressure_mpa")} IS NULL THEN NULL
             WHEN pressure_mpa < 13 THEN (1, 'PRESSURE_CRITICAL_LOW', 40)
             WHEN pressure_mpa < 14.5 THEN (2, 'PRESSURE_WARN_LOW', 15)
             WHEN pressure_mpa > 17 THEN (3, 'PRESSURE_CRITICAL_HIGH', 40)
             WHEN pressure_mpa > 15.5 THEN (4, 'PRESSURE_WARN_HIGH', 10) END,
        CASE WHEN {nan_to_null("temp_hot_c")} IS NULL THEN NULL
             WHEN temp_hot_c > 340 THEN (5, 'TEMP_CRITICAL_HIGH', 45)
             WHEN temp_hot_c > 320 THEN (6, 'TEMP_WARN_HIGH', 20) END,
        CASE WHEN {nan_to_null("neutron_flux_pct")} IS NULL THEN NULL
             WHEN neutron_flux_pct > 95 THEN (7, 'NEUTRON_FLUX_CRITICAL', 30)
             WHEN neutron_flux_pct > 85 THEN (8, 'NEUTRON_FLUX_HIGH', 10) END,
        CASE WHEN flow_pct < 40 THEN (9, 'FLOW_CRITICAL_LOW', 45)
             WHEN flow_pct < 70 THEN (10, 'FLOW_WARN_LOW', 20) END,
        CASE WHEN {nan_to_null("radiation_usvh")} IS NULL THEN NULL
             WHEN radiation_usvh > 0.5 THEN (11, 'RADIATION_CRITICAL', 35)
             WHEN radiation_usvh > 0.2 THEN (12, 'RADIATION_ELEVATED', 15) END,
        CASE WHEN power_mwe < 10 THEN (13, 'POWER_ZERO', 30) END
    ] IF rule IS NOT NULL] AS fired FROM {source})
    """


SCORED = build_scoring_query("readings")
MEAN_SCORE = "((200 * sum(score) + count(*)) // (2 * count(*)))::DOUBLE / 100"
HISTORY_COLUMN_LIST = "score, risk_level, triggered_rules, pressure_mpa, temp_hot_c, radiation_usvh, flow_pct"

# Reading scores, excluding the free-text details column.
READING_SCORES = (
    f"SELECT seq, reactor_id, score, risk_level, triggered_rules FROM ({SCORED})"
)

SCORE_HISTORY = (
    f"SELECT seq, reactor_id, {HISTORY_COLUMN_LIST}, received_at FROM ({SCORED})"
)

_NOMINAL_VALUES = dict(zip(SCORED_SENSORS, (60, 15, 305, 100, 0.12, 600)))
_IS_MISSING = {name: f"({nan_to_null(name)} IS NULL)" for name in _NOMINAL_VALUES}

SCORING_PAYLOADS = f"""
SELECT seq, coalesce(reactor_id, 'UNKNOWN') AS reactor_id,
       CASE WHEN {IS_VALID_EPOCH} THEN make_timestamp(floor(ts_epoch)::BIGINT * 1000000)::VARCHAR END
           AS event_text,
       {", ".join(f"if({_IS_MISSING[n]}, {v}, {n}) AS {n}" for n, v in _NOMINAL_VALUES.items())},
       {" + ".join(f"{predicate}::BIGINT" for predicate in _IS_MISSING.values())} AS defaults_used
FROM readings
"""


def _format_sensor_sql(sensor: str, scale: int) -> str:
    format_expr = f"{sensor}::VARCHAR::DECIMAL(38, {scale})::VARCHAR"
    return f"CASE WHEN isfinite({sensor}) THEN {format_expr} ELSE '?' END"


def build_alert_routing_query(source: str) -> str:
    """Build a query that returns the alert route and log line for each reading in ``source``."""
    return f"""
    SELECT seq, reactor_id, if(is_alert, 'WARNING', 'OK') AS route,
           route || ' [' || risk_level || '] score=' || score
           || ' | P=' || {_format_sensor_sql("pressure_mpa", 2)}
           || 'MPa T=' || {_format_sensor_sql("temp_hot_c", 1)} || 'C'
           || if(is_alert,
                 ' Rad=' || {_format_sensor_sql("radiation_usvh", 4)} || ' | Rules: ' || triggered_rules,
                 '') AS line
    FROM ({build_scoring_query(source)})
    """


RISK_ALERT_ROUTING = build_alert_routing_query("readings")


def build_catalogue_scores_query(source: str) -> str:
    """Build a query that scores ``source`` per custom catalogue, keeping rows where a rule fires."""
    return f"""
    WITH conditions AS (SELECT rule_no, unnest(conditions, recursive := true) FROM risk_rules),
    measured AS (
        SELECT seq, reactor_id, unnest({list(SENSORS)}) AS sensor,
               unnest([{", ".join(SENSORS)}]) AS value
        FROM {source}),
    met AS (
        SELECT seq, reactor_id, rule_no, count(*) AS conditions_met
        FROM measured JOIN conditions USING (sensor)
        WHERE NOT isnan(value) AND NOT isnan(bound)
          AND CASE op WHEN '<' THEN value < bound WHEN '<=' THEN value <= bound
                      WHEN '>' THEN value > bound WHEN '>=' THEN value >= bound END
        GROUP BY ALL)
    SELECT seq, rule_set, reactor_id, sum(coalesce(points, 0))::BIGINT AS score,
           {risk_level_sql("score")} AS risk_level,
           string_agg(rule_id, ',' ORDER BY rule_no) AS triggered_rules
    FROM met JOIN risk_rules USING (rule_no)
    WHERE conditions_met = len(conditions) GROUP BY seq, rule_set, reactor_id
    """


CUSTOM_RULE_SCORES = build_catalogue_scores_query("readings")

RULE_SET_COMPARISON = f"""
WITH standard AS (
    SELECT seq, reactor_id, score, risk_level,
           unnest((SELECT list(DISTINCT rule_set) FROM risk_rules)) AS rule_set
    FROM ({SCORED}))
SELECT rule_set, standard.risk_level AS standard_level,
       coalesce(custom.risk_level, 'LOW') AS custom_level, count(*) AS events,
       count(DISTINCT standard.reactor_id) AS reactors,
       sum(coalesce(custom.score, 0) - standard.score)::BIGINT AS score_change
FROM standard LEFT JOIN ({CUSTOM_RULE_SCORES}) custom USING (seq, rule_set) GROUP BY ALL
"""

_SCORED_REQUESTS = build_scoring_query(f"""(
    SELECT request_id,
           if(json_exists(body, '$.reactor_id'), body ->> '$.reactor_id', 'UNKNOWN') AS reactor_id,
           {", ".join(f"{json_number(name)} AS {name}" for name in SCORED_SENSORS)}
    FROM ({with_body("score_requests")}) WHERE body IS NOT NULL)""")

SCORE_REQUEST_INTAKE = f"""
SELECT request_id, received_at, score IS NOT NULL AS accepted, reactor_id, {HISTORY_COLUMN_LIST}
FROM score_requests LEFT JOIN ({_SCORED_REQUESTS}) USING (request_id)
"""


def build_stats_report_query(history_query: str, order_column: str) -> str:
    """Build the stats report query for scored events; ``order_column`` defines arrival order."""
    return f"""
    WITH history AS ({history_query}),
    ranked AS (
        SELECT rule[2] || ':' || count(*) AS entry,
               row_number() OVER (ORDER BY count(*) DESC, min({order_column}), rule[1]) AS place
        FROM (SELECT {order_column}, unnest(fired) AS rule FROM history) GROUP BY rule),
    latest AS (FROM history ORDER BY {order_column} DESC LIMIT 5)
    SELECT count(*) AS total_events, {MEAN_SCORE} AS avg_score,
           max(score) AS max_score, min(score) AS min_score,
           count(*) FILTER (risk_level = 'LOW') AS low_count,
           count(*) FILTER (risk_level = 'MEDIUM') AS medium_count,
           count(*) FILTER (risk_level = 'HIGH') AS high_count,
           count(*) FILTER (risk_level = 'CRITICAL') AS critical_count,
           (SELECT coalesce(string_agg(entry, ',' ORDER BY place), '') FROM ranked
            WHERE place <= 10) AS top_triggered_rules,
           (SELECT coalesce(string_agg(concat_ws(':', {order_column}, score, risk_level), ','
                                       ORDER BY {order_column}), '') FROM latest) AS recent_events
    FROM history
    """


STATS_REPORT = build_stats_report_query(_SCORED_REQUESTS, "request_id")

_SUMMARY_AGGREGATES = f"""
count(*) AS total_events, {MEAN_SCORE} AS avg_score, min(score) AS min_score,
max(score) AS max_score, count(*) FILTER (is_alert) AS alert_events,
first(seq ORDER BY score DESC, seq) AS worst_seq
"""

SCORE_SUMMARY = f"SELECT {_SUMMARY_AGGREGATES} FROM ({SCORED})"

SCORE_SUMMARY_BY_REACTOR = (
    f"SELECT reactor_id, {_SUMMARY_AGGREGATES} FROM ({SCORED}) GROUP BY reactor_id"
)

RISK_DISTRIBUTION = f"""
SELECT risk_level, count(seq) AS events,
       count(seq) / (SELECT nullif(count(*), 0) FROM readings) AS share
FROM (SELECT unnest(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL']) AS risk_level)
LEFT JOIN ({SCORED}) USING (risk_level) GROUP BY risk_level
"""

_FIRINGS = f"SELECT seq, reactor_id, unnest(fired) AS rule FROM ({SCORED})"
_RULE_AGGREGATES = """
rule[2] AS rule_id, count(*) AS firings, count(DISTINCT reactor_id) AS reactors,
min(seq) AS first_seq
"""

RULE_COUNTS = f"SELECT {_RULE_AGGREGATES} FROM ({_FIRINGS}) GROUP BY rule"

TOP_RULES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, min(seq), rule[1]) AS place, {_RULE_AGGREGATES}
FROM ({_FIRINGS}) GROUP BY rule QUALIFY place <= 10
"""

RULE_COOCCURRENCE = f"""
WITH firings AS (SELECT seq, rule, count(*) OVER (PARTITION BY rule) AS total FROM ({_FIRINGS}))
SELECT a.rule[2] AS rule_a, b.rule[2] AS rule_b, count(*) AS together,
       a.total AS firings_a, b.total AS firings_b,
       count(*) * (SELECT count(*) FROM readings) / (a.total * b.total) AS lift
FROM firings a JOIN firings b ON a.seq = b.seq AND a.rule[1] < b.rule[1]
GROUP BY a.rule, b.rule, a.total, b.total
"""

RECENT_EVENTS = f"""
SELECT seq, reactor_id, row_number() OVER (PARTITION BY reactor_id ORDER BY seq) AS place,
       received_at, {HISTORY_COLUMN_LIST}
FROM (FROM ({SCORED}) QUALIFY row_number() OVER (PARTITION BY reactor_id ORDER BY seq DESC) <= 5)
"""
