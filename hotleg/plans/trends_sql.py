"""DuckDB reference queries for the jobs in :mod:`hotleg.plans.trends`.

They use plain window functions and a recursive CTE, so they share no logic with the slice-based
Spark operators.
"""

from hotleg.plans.ingest_sql import nan_to_null

_P = nan_to_null("pressure_mpa")
_T = nan_to_null("temp_hot_c")
BREACHES = f"""concat_ws(',', if({_P} <= 13, 'PRESSURE_LOW', NULL),
    if({_P} >= 17, 'PRESSURE_HIGH', NULL), if({_T} >= 320, 'TEMP_HIGH', NULL))"""


def build_analyser_ctes(source: str) -> str:
    """Build a WITH clause that applies each step of the trend analyser to ``source``."""
    return f"""
    WITH RECURSIVE rated AS (
        SELECT seq, reactor_id, ts_epoch, {_P} AS p, {_T} AS t, {BREACHES} AS breaches,
               ts_epoch - lag(ts_epoch, 4) OVER w AS dt,
               (pressure_mpa - lag(pressure_mpa, 4) OVER w) / dt AS p_rate,
               (temp_hot_c - lag(temp_hot_c, 4) OVER w) / dt AS t_rate,
               {nan_to_null("p_rate")} AS p_slope, {nan_to_null("t_rate")} AS t_slope
        FROM {source}
        WHERE reactor_id IS NOT NULL AND pressure_mpa IS NOT NULL AND temp_hot_c IS NOT NULL
          AND isfinite(ts_epoch)
        WINDOW w AS (PARTITION BY reactor_id ORDER BY seq)),
    eligible AS (
        SELECT *, p - 15.07 AS p_dev, t - 305.4 AS t_dev FROM rated WHERE dt > 0 AND breaches = ''),
    forecasts AS (
        SELECT *, (limit_value - signal_value) / slope AS eta_s FROM (
            SELECT seq, 'pressure_mpa' AS sensor, reactor_id, ts_epoch, p AS signal_value,
                   p_slope AS slope, if(p_slope > 0, 17, 13)::DOUBLE AS limit_value,
                   sign(p_slope) * p_dev > 0.05 AS leaves, 0.05 AS rapid, 0.01 AS creeping
            FROM eligible WHERE p_slope <> 0
            UNION ALL
            SELECT seq, 'temp_hot_c', reactor_id, ts_epoch, t, t_slope, 320, t_dev > 0.5, 0.4, 0.05
            FROM eligible WHERE t_slope > 0)
        WHERE isfinite(slope)),
    warnings AS (
        SELECT *, if(abs(slope) >= rapid, 'RAPID', 'CREEPING') AS severity FROM forecasts
        WHERE leaves AND abs(slope) >= creeping AND eta_s > 0
          AND eta_s < if(abs(slope) >= rapid, 30, 90)),
    recoveries AS (
        SELECT seq, 'PRESS_OK' AS channel, reactor_id, ts_epoch, p AS signal_value, p_slope AS slope
        FROM eligible WHERE (p_dev > 0.05 AND p_slope < -0.001) OR (p_dev < -0.05 AND p_slope > 0.1)
        UNION ALL
        SELECT seq, 'TEMP_OK', reactor_id, ts_epoch, t, t_slope FROM eligible
        WHERE (t_dev > 0.5 AND t_slope < -0.005) OR (t_dev < -0.5 AND t_slope > 0.005)),
    entries AS (
        SELECT * EXCLUDE (inside) FROM (
            SELECT seq, unnest(['PRESS_STABLE', 'TEMP_STABLE']) AS channel, reactor_id, ts_epoch,
                   unnest([p, t]) AS signal_value,
                   unnest([abs(p_dev) <= 0.05, abs(t_dev) <= 0.5]) AS inside
            FROM eligible)
        QUALIFY inside
            AND lag(inside) OVER (PARTITION BY reactor_id, channel ORDER BY seq) IS NOT TRUE),
    candidates AS MATERIALIZED (
        SELECT seq, 'BREACH_ALERT' AS channel, reactor_id, ts_epoch, breaches, 3 AS pause
        FROM rated WHERE breaches <> ''
        UNION ALL BY NAME
        SELECT seq, if(sensor = 'temp_hot_c', 'TEMP_WARN', 'PRESS_WARN') AS channel, reactor_id,
               ts_epoch, severity, signal_value, slope, eta_s, 5 AS pause
        FROM warnings
        UNION ALL BY NAME
        SELECT *, 10 AS pause FROM recoveries),
    emitted AS (
        SELECT reactor_id, channel, min(seq) - 1 AS seq, 0::DOUBLE AS clock
        FROM candidates GROUP BY reactor_id, channel
        UNION ALL
        SELECT reactor_id, channel, min(c.seq), arg_min(c.ts_epoch, c.seq)
        FROM emitted e JOIN candidates c USING (reactor_id, channel)
        WHERE c.seq > e.seq AND c.ts_epoch - e.clock >= c.pause GROUP BY reactor_id, channel),
    alerts AS (
        SELECT seq, channel, reactor_id, ts_epoch, severity, signal_value, slope, eta_s, breaches
        FROM (FROM candidates SEMI JOIN emitted USING (reactor_id, channel, seq)
              UNION ALL BY NAME FROM entries))
    """


_ARCHIVE_CTES = build_analyser_ctes("readings")

RATES_OF_CHANGE = f"""{_ARCHIVE_CTES}
SELECT seq, reactor_id, ts_epoch, dt,
       if(dt > 0 AND isfinite(p_slope), p_slope, NULL) AS pressure_slope,
       if(dt > 0 AND isfinite(t_slope), t_slope, NULL) AS temp_slope
FROM rated
"""

LIMIT_BREACHES = f"""
SELECT seq, reactor_id, ts_epoch, pressure_mpa, temp_hot_c, {BREACHES} AS breaches
FROM readings WHERE breaches <> ''
"""

SETPOINT_DEVIATION = """
SELECT seq, reactor_id,
       if(isfinite(pressure_mpa), pressure_mpa - 15.07, NULL) AS pressure_dev,
       coalesce(abs(pressure_dev) <= 0.05, false) AS pressure_in_band,
       if(isfinite(temp_hot_c), temp_hot_c - 305.4, NULL) AS temp_dev,
       coalesce(abs(temp_dev) <= 0.5, false) AS temp_in_band
FROM readings
"""

TREND_DIRECTIONS = f"""{_ARCHIVE_CTES}
SELECT seq, reactor_id, ts_epoch,
    CASE WHEN abs(p_dev) <= 0.05 THEN 'STABLE'
         WHEN (p_dev > 0 AND p_slope > 0.001) OR (p_dev < 0 AND p_slope < -0.001) THEN 'DIVERGING'
         WHEN (p_dev > 0 AND p_slope < -0.001) OR (p_dev < 0 AND p_slope > 0.1) THEN 'CONVERGING'
         ELSE 'NEUTRAL' END AS pressure_direction,
    CASE WHEN abs(t_dev) <= 0.5 THEN 'STABLE'
         WHEN (t_dev > 0 AND t_slope > 0.005) OR (t_dev < 0 AND t_slope < -0.1) THEN 'DIVERGING'
         WHEN (t_dev > 0 AND t_slope < -0.005) OR (t_dev < 0 AND t_slope > 0.005) THEN 'CONVERGING'
         ELSE 'NEUTRAL' END AS temp_direction
FROM eligible
"""

_FORECAST_COLUMNS = "signal_value, slope, limit_value, eta_s"

TIME_TO_LIMIT = f"{_ARCHIVE_CTES} SELECT seq, sensor, reactor_id, ts_epoch, {_FORECAST_COLUMNS} FROM forecasts"

_WARNINGS = f"{_ARCHIVE_CTES} SELECT seq, reactor_id, ts_epoch, severity, {_FORECAST_COLUMNS} FROM warnings"

PRESSURE_FORECAST = f"{_WARNINGS} WHERE sensor = 'pressure_mpa'"

TEMPERATURE_FORECAST = f"{_WARNINGS} WHERE sensor = 'temp_hot_c'"

RECOVERY_NOTICES = f"{_ARCHIVE_CTES} SELECT * FROM recoveries"

BAND_ENTRIES = f"{_ARCHIVE_CTES} SELECT * FROM entries"

TREND_ALERTS_REPLAY = f"{_ARCHIVE_CTES} SELECT * FROM alerts"

ALARMS = f"{TREND_ALERTS_REPLAY} WHERE channel IN ('BREACH_ALERT', 'PRESS_WARN', 'TEMP_WARN')"

BREACH_ALERT_COOLDOWN = f"""{_ARCHIVE_CTES}
SELECT a.seq, a.reactor_id, a.ts_epoch, a.breaches, count(*) - 1 AS muted_after
FROM candidates c ASOF JOIN alerts a
  ON c.reactor_id = a.reactor_id AND c.channel = a.channel AND c.seq >= a.seq
WHERE c.channel = 'BREACH_ALERT' GROUP BY ALL
"""

FORECAST_ACCURACY = f"""{_ARCHIVE_CTES},
hits AS (
    SELECT w.seq, w.sensor, min(r.ts_epoch - w.ts_epoch) AS actual_s
    FROM warnings w JOIN ({LIMIT_BREACHES}) r USING (reactor_id)
    WHERE r.ts_epoch - w.ts_epoch > 0 AND r.ts_epoch - w.ts_epoch <= 120
      AND CASE limit_value WHEN 13 THEN {_P} <= 13 WHEN 17 THEN {_P} >= 17 ELSE {_T} >= 320 END
    GROUP BY ALL)
SELECT seq, sensor, reactor_id, severity, eta_s, actual_s IS NOT NULL AS came_true, actual_s,
       actual_s - eta_s AS error_s
FROM warnings LEFT JOIN hits USING (seq, sensor)
"""
