"""DuckDB reference queries for the jobs in :mod:`hotleg.plans.control`.

Unlike the Spark plans, these process controller state transitions and commands sequentially.
"""

from hotleg.plans.ingest_sql import IS_VALID_EPOCH, nan_to_null
from hotleg.plans.scoring_sql import SCORED
from hotleg.plans.trends_sql import TREND_ALERTS_REPLAY


def build_controller_cte(
    source: str, pressures: str = "[15.5]", slopes: str = "[0.06]"
) -> str:
    """Build a WITH clause that runs the controller on ``source`` per steam-dump threshold pair."""
    return f"""
    WITH RECURSIVE inputs AS (
        SELECT seq, reactor_id, ts_epoch, pressure_mpa, temp_hot_c, radiation_usvh, flow_pct,
               neutron_flux_pct, {nan_to_null("pressure_mpa")} AS p,
               {nan_to_null("radiation_usvh")} AS r, row_number() OVER w AS reading_no,
               ts_epoch - lag(ts_epoch, 4) OVER w AS dt,
               if(dt >= 2, (pressure_mpa - lag(pressure_mpa, 4) OVER w) / dt, 0) AS p_slope,
               {nan_to_null("p_slope")} AS s,
               if(dt >= 2, (temp_hot_c - lag(temp_hot_c, 4) OVER w) / dt, 0) AS t_slope
        FROM {source}
        WHERE isfinite(ts_epoch) AND reactor_id IS NOT NULL AND pressure_mpa IS NOT NULL
          AND radiation_usvh IS NOT NULL AND temp_hot_c IS NOT NULL AND flow_pct IS NOT NULL
          AND neutron_flux_pct IS NOT NULL
        WINDOW w AS (PARTITION BY reactor_id ORDER BY seq)),
    triggers AS MATERIALIZED (
        SELECT *, CASE WHEN reading_no <= 15 THEN NULL
                       WHEN flow_pct < 40 OR {nan_to_null("temp_hot_c")} > 340 THEN 'SCRAM'
                       WHEN (p > dump_pressure OR s > dump_slope) AND r < 0.13 THEN 'STEAM_DUMP'
                       WHEN (s <= -0.02 AND r >= 0.13) OR p < 13 THEN 'EMERGENCY_BORON'
                  END AS called
        FROM (SELECT *, unnest({slopes})::DOUBLE AS dump_slope
              FROM (SELECT *, unnest({pressures})::DOUBLE AS dump_pressure FROM inputs))),
    exits AS MATERIALIZED (
        SELECT reactor_id, dump_pressure, dump_slope, reading_no, previous_action,
               CASE WHEN called IS NOT NULL THEN called
                    WHEN previous_action = 'STEAM_DUMP' AND p <= 14.8 THEN 'NONE'
                    WHEN previous_action = 'EMERGENCY_BORON' AND neutron_flux_pct <= 20 THEN 'NONE'
               END AS action
        FROM (SELECT *,
                     unnest(['NONE', 'SCRAM', 'STEAM_DUMP', 'EMERGENCY_BORON']) AS previous_action
              FROM triggers)
        WHERE action <> previous_action),
    steps AS (
        SELECT DISTINCT reactor_id, dump_pressure, dump_slope, 0::BIGINT AS step_no,
               'NONE' AS previous_action, 'NONE' AS state
        FROM triggers
        UNION ALL
        SELECT reactor_id, dump_pressure, dump_slope, min(reading_no), state,
               arg_min(action, reading_no)
        FROM steps JOIN exits USING (reactor_id, dump_pressure, dump_slope)
        WHERE exits.previous_action = state AND reading_no > step_no
        GROUP BY reactor_id, dump_pressure, dump_slope, state),
    states AS (
        SELECT t.*, step_no, previous_action, state
        FROM triggers t ASOF JOIN steps s
          ON t.reactor_id = s.reactor_id AND t.dump_pressure = s.dump_pressure
         AND t.dump_slope = s.dump_slope AND reading_no >= step_no),
    commands AS (
        SELECT seq, reactor_id, ts_epoch, previous_action, state AS action,
               coalesce({_REASON_EXPR}, if(previous_action = 'STEAM_DUMP', 'PRESSURE_SAFE', 'FLUX_SAFE'))
                   AS reason
        FROM states WHERE reading_no = step_no),
    actions AS (
        SELECT reactor_id, seq, ts_epoch, action, reason, count(*) OVER w AS commands FROM commands
        WINDOW w AS (PARTITION BY reactor_id) QUALIFY seq = max(seq) OVER w)
    """


_REASON_EXPR = """CASE called WHEN 'SCRAM' THEN 'COOLING_LOST' WHEN 'STEAM_DUMP' THEN 'PRESSURE_SURGE'
                         WHEN 'EMERGENCY_BORON' THEN 'LEAK_DETECTED' END"""
_ARCHIVE_CTE = build_controller_cte("readings")

GUARDED_RATES = f"""{_ARCHIVE_CTE}
SELECT seq, reactor_id, reading_no, reading_no <= 15 AS is_warmup,
       greatest(15 - reading_no, 0) AS remaining, if(isfinite(s), s, NULL) AS pressure_slope,
       if(isfinite(t_slope), t_slope, NULL) AS temp_slope
FROM inputs
"""

SAFETY_TRIGGERS = f"""{_ARCHIVE_CTE}
SELECT seq, reactor_id, called AS trigger_action, {_REASON_EXPR} AS reason,
       called IS NULL AND pressure_mpa <= 14.8 AS releases_dump,
       called IS NULL AND neutron_flux_pct <= 20 AS releases_boron
FROM triggers WHERE reading_no > 15
"""

SAFETY_STATES = f"""{_ARCHIVE_CTE}
SELECT seq, reactor_id, ts_epoch, reading_no <= 15 AS is_warmup, state FROM states
"""

SAFETY_COMMANDS_REPLAY = f"""{_ARCHIVE_CTE}
SELECT *, seq = max(seq) OVER (PARTITION BY reactor_id) AS is_current FROM commands
"""

CURRENT_SAFETY_ACTIONS = f"{_ARCHIVE_CTE} SELECT * FROM actions"

STATUS_FEED = """
SELECT seq, reactor_id, ts_epoch, 'WARMUP' AS phase, 15 - reading_no AS remaining, pressure_mpa
FROM states WHERE reading_no <= 15
UNION ALL BY NAME
SELECT seq, reactor_id, ts_epoch, 'MONITORING' AS phase, pressure_mpa, temp_hot_c, radiation_usvh,
       if(isfinite(s), s, NULL) AS pressure_slope,
       if(isfinite(t_slope), t_slope, NULL) AS temp_slope
FROM states WHERE reading_no > 15 AND state = 'NONE'
"""

MONITORING_STATUS = _ARCHIVE_CTE + STATUS_FEED

SAFETY_ACTION_INTERVALS = f"""{_ARCHIVE_CTE},
periods AS (
    SELECT min(seq) AS start_seq, reactor_id, state AS action, count(*) AS events,
           arg_min(ts_epoch, seq) AS start_epoch, min(p) FILTER (isfinite(p)) AS min_pressure,
           max(p) FILTER (isfinite(p)) AS max_pressure,
           max(temp_hot_c) FILTER (isfinite(temp_hot_c)) AS max_temp_hot
    FROM states GROUP BY reactor_id, step_no, state)
SELECT start_seq, reactor_id, action, start_epoch, lead(start_epoch) OVER w AS end_epoch,
       end_epoch - start_epoch AS duration_s, lead(action) OVER w AS next_action, events,
       min_pressure, max_pressure, max_temp_hot
FROM periods WINDOW w AS (PARTITION BY reactor_id ORDER BY start_seq) QUALIFY action <> 'NONE'
"""

CONTROLLER_THRESHOLD_SWEEP = f"""
{build_controller_cte("readings", "[15.3, 15.5, 15.7]", "[0.04, 0.06, 0.08]")}
SELECT dump_pressure, dump_slope,
       count(*) FILTER (reading_no = step_no AND state = 'SCRAM') AS scrams,
       count(*) FILTER (reading_no = step_no AND state = 'STEAM_DUMP') AS steam_dumps,
       count(*) FILTER (reading_no = step_no AND state = 'EMERGENCY_BORON') AS borations,
       count(*) FILTER (reading_no = step_no AND state = 'NONE') AS releases,
       count(*) FILTER (state <> 'NONE') AS active_events,
       count(DISTINCT reactor_id) FILTER (reading_no = step_no) AS reactors
FROM (SELECT *, unnest([0.04, 0.06, 0.08])::DOUBLE AS dump_slope
      FROM (SELECT unnest([15.3, 15.5, 15.7])::DOUBLE AS dump_pressure))
LEFT JOIN states USING (dump_pressure, dump_slope) GROUP BY ALL
"""

CONTROLLER_BLIND_SPOTS = f"""{_ARCHIVE_CTE}
SELECT triggered_rules, score, count(*) AS events,
       count(*) FILTER (state = 'NONE') AS unhandled_events,
       count(DISTINCT states.reactor_id) FILTER (state = 'NONE') AS reactors,
       min(seq) FILTER (state = 'NONE') AS first_seq
FROM states JOIN ({SCORED}) USING (seq)
WHERE reading_no > 15 AND is_alert GROUP BY triggered_rules, score HAVING unhandled_events > 0
"""


def _typed_field_sql(field: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    number = f"TRY_CAST(trim({field}, ' ') AS DOUBLE)"
    is_number = (
        f"regexp_full_match(trim({field}, ' '), '{pattern}') AND isfinite({number})"
    )
    return f"if({is_number}, {number}, NULL)"


def _build_settings_cte(commands_sql: str, order_by: str) -> str:
    """Build a WITH clause that applies each reactor's commands in order, tracking their source."""
    return f"""
    WITH RECURSIVE given AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY reactor_id ORDER BY {order_by}) AS turn,
               {_typed_field_sql("rods_out")} AS rods_number, {_typed_field_sql("boron")} AS boron_number
        FROM ({commands_sql})),
    folded AS (
        SELECT DISTINCT 0::BIGINT AS turn, reactor_id, 55::DOUBLE AS rods_out, 700::DOUBLE AS boron,
               'NONE' AS fault, 'NONE' AS safety_system, NULL::VARCHAR AS safety_source,
               false AS blocked, false AS aborted
        FROM given
        UNION ALL
        SELECT g.turn, g.reactor_id,
               if(is_locked OR g.rods_number IS NULL, f.rods_out, g.rods_number),
               if(is_locked OR fails OR g.boron IS NULL, f.boron, greatest(g.boron_number, 0)),
               if(fails, f.fault, coalesce(g.fault, f.fault)),
               if(fails, f.safety_system, coalesce(g.safety_system, f.safety_system)),
               if(fails OR g.safety_system IS NULL, f.safety_source, g.source),
               is_locked AND coalesce(g.rods_out, g.boron) IS NOT NULL, fails
        FROM (SELECT f, g, coalesce(g.safety_system, f.safety_system) = 'SCRAM' AS is_locked,
                     NOT is_locked AND ((g.rods_out IS NOT NULL AND g.rods_number IS NULL)
                         OR (g.boron IS NOT NULL AND g.boron_number IS NULL)) AS fails
              FROM folded f JOIN given g ON g.reactor_id = f.reactor_id AND g.turn = f.turn + 1))
    """


_MANUAL_COMMANDS = "SELECT DISTINCT *, 'MANUAL' AS source, command_id AS source_id FROM control_commands"

CONTROL_SETTINGS = f"""{_build_settings_cte(_MANUAL_COMMANDS, "command_id")}
SELECT command_id, reactor_id, ts_epoch, folded.* EXCLUDE (turn, reactor_id, safety_source)
FROM folded JOIN given USING (reactor_id, turn)
"""

_MERGED_COMMANDS = f"""
SELECT *, max(if(isfinite(ts_epoch), ts_epoch, '-inf'::DOUBLE))
              OVER (PARTITION BY reactor_id, source ORDER BY source_id) AS given_at
FROM ({_MANUAL_COMMANDS} UNION ALL BY NAME
      SELECT 'AUTO' AS source, seq AS source_id, reactor_id, ts_epoch, action AS safety_system
      FROM ({SAFETY_COMMANDS_REPLAY}))
"""

MERGED_CONTROL_SETTINGS = f"""{_build_settings_cte(_MERGED_COMMANDS, "given_at, source DESC, source_id")}
SELECT source, source_id, reactor_id, turn AS step_no, ts_epoch, folded.* EXCLUDE (turn, reactor_id)
FROM folded JOIN given USING (reactor_id, turn)
"""

READINGS_WITH_SETTINGS = f"""
WITH settings AS (
    FROM ({CONTROL_SETTINGS}) WHERE isfinite(ts_epoch)
    QUALIFY command_id = max(command_id) OVER (PARTITION BY reactor_id, ts_epoch)),
seen AS (
    SELECT seq, command_id, rods_out, boron, fault, safety_system
    FROM (FROM readings WHERE isfinite(ts_epoch)) ASOF JOIN settings USING (reactor_id, ts_epoch))
SELECT seq, reactor_id, ts_epoch, command_id, coalesce(rods_out, 55) AS rods_out,
       coalesce(boron, 700) AS boron, coalesce(fault, 'NONE') AS fault,
       coalesce(safety_system, 'NONE') AS safety_system
FROM readings LEFT JOIN seen USING (seq)
"""

SCRAMS = """
SELECT DISTINCT command_id, reactor_id, ts_epoch FROM control_commands
WHERE safety_system = 'SCRAM' AND isfinite(ts_epoch)
"""

SCRAM_CONTEXT = f"""
SELECT command_id, seq, reactor_id, r.ts_epoch - c.ts_epoch AS offset_s, neutron_flux_pct,
       control_rods_out_pct, pressure_mpa, temp_hot_c, flow_pct
FROM ({SCRAMS}) c JOIN readings r USING (reactor_id) WHERE offset_s BETWEEN -30 AND 30
"""


def _mean_flux_sql(start_s: int, end_s: int) -> str:
    return f"""(
        SELECT avg(neutron_flux_pct) FROM readings r
        WHERE r.reactor_id = m.reactor_id AND isfinite(neutron_flux_pct) AND isfinite(r.ts_epoch)
          AND r.ts_epoch >= m.ts_epoch + {start_s} AND r.ts_epoch < m.ts_epoch + {end_s})"""


ROD_COMMAND_RESPONSE = f"""
WITH moves AS (
    SELECT *, rods_out - lag(rods_out, 1, 55) OVER (PARTITION BY reactor_id ORDER BY command_id)
                  AS rod_change
    FROM ({CONTROL_SETTINGS}) QUALIFY rod_change <> 0),
measured AS (
    SELECT *, {_mean_flux_sql(-10, 0)} AS flux_before, {_mean_flux_sql(15, 25)} AS flux_after FROM moves m)
SELECT command_id, reactor_id, rod_change, flux_before, flux_after,
       (flux_after - flux_before) / rod_change AS gain,
       EXISTS (FROM control_commands c
               WHERE c.reactor_id = m.reactor_id AND c.command_id <> m.command_id
                 AND c.ts_epoch >= m.ts_epoch - 10 AND c.ts_epoch < m.ts_epoch + 25) AS disturbed
FROM measured m
"""

# Operator log entries, excluding the message text.
OPERATOR_LOG_ENTRIES = f"""
WITH entries AS (
    SELECT *, CASE WHEN {IS_VALID_EPOCH} THEN make_timestamp(floor(ts_epoch)::BIGINT * 1000000) END
                  AS event_time
    FROM (FROM ({TREND_ALERTS_REPLAY})
          UNION ALL BY NAME SELECT *, 'COMMAND' AS channel FROM ({SAFETY_COMMANDS_REPLAY})))
SELECT seq, channel, reactor_id,
       row_number() OVER (PARTITION BY reactor_id ORDER BY seq, channel) AS line_no,
       strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS iso_time,
       strftime(event_time, '%H:%M:%S') AS clock_time
FROM entries
"""
