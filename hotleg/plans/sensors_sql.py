"""DuckDB reference queries for the jobs in :mod:`hotleg.plans.sensors`."""

from hotleg.plans.incidents_sql import TIME_ORDER_WINDOW, HAS_REACTOR_AND_TIME
from hotleg.plans.ingest_sql import IS_VALID_EPOCH
from hotleg.plans.reports_sql import unpivot_sensors
from hotleg.schema import SCORED_SENSORS, SENSORS

_SIGNALS = unpivot_sensors(["pressure_mpa", "temp_hot_c"])

SENSOR_QUALITY_PROFILE = f"""
SELECT reactor_id, sensor, count(*) AS events, count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (NOT isfinite(value)) AS bad_values,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM ({unpivot_sensors(SENSORS)}) GROUP BY ALL
"""

_SENSOR_WINDOW = "WINDOW w AS (PARTITION BY reactor_id, sensor ORDER BY ts_epoch, seq)"

FROZEN_SENSORS = f"""
WITH marked AS (
    SELECT *, (isfinite(value) AND value = lag(value) OVER w
               AND ts_epoch - lag(ts_epoch) OVER w <= 5) IS NOT TRUE AS starts
    FROM ({unpivot_sensors(["pressure_mpa", "temp_hot_c", "neutron_flux_pct", "radiation_usvh"])})
    WHERE {HAS_REACTOR_AND_TIME} {_SENSOR_WINDOW}),
numbered AS (SELECT *, sum(starts::INT) OVER w AS stretch FROM marked {_SENSOR_WINDOW})
SELECT sensor, first(seq ORDER BY ts_epoch, seq) AS first_seq, reactor_id,
       min(ts_epoch) AS start_epoch, max(ts_epoch) AS end_epoch, min(value) AS signal_value,
       count(*) AS events
FROM numbered GROUP BY reactor_id, sensor, stretch HAVING events >= 10
"""

LATENESS_SWEEP = f"""
WITH timed AS (
    SELECT seq, max(floor(ts_epoch)) OVER (ORDER BY seq) - floor(ts_epoch) AS behind_fleet,
           max(floor(ts_epoch)) OVER (PARTITION BY reactor_id ORDER BY seq) - floor(ts_epoch)
               AS behind_reactor
    FROM readings WHERE {IS_VALID_EPOCH})
SELECT delay_s, (SELECT count(*) FROM timed) AS events,
       (SELECT count(*) FROM timed WHERE behind_fleet > delay_s) AS late_in_fleet,
       (SELECT count(*) FROM timed WHERE behind_reactor > delay_s) AS late_in_reactor
FROM (SELECT unnest([0, 5, 30, 300, 3600])::BIGINT AS delay_s)
"""

RESAMPLE_ONE_SECOND = f"""
WITH points AS (
    SELECT reactor_id, ts_epoch, seq, pressure_mpa AS p, temp_hot_c AS t FROM readings
    WHERE reactor_id IS NOT NULL AND {IS_VALID_EPOCH} AND isfinite(p) AND isfinite(t)
    QUALIFY seq = max(seq) OVER (PARTITION BY reactor_id, ts_epoch)),
steps AS (
    SELECT *, lead(ts_epoch) OVER w AS next_epoch, lead(p) OVER w AS next_p,
           lead(t) OVER w AS next_t
    FROM points {TIME_ORDER_WINDOW} QUALIFY next_epoch - ts_epoch <= 5),
grid AS (
    SELECT *, unnest(range(floor(ts_epoch)::BIGINT + 1, ceil(next_epoch)::BIGINT)) AS tick
    FROM steps)
SELECT reactor_id, ts_epoch::BIGINT AS epoch_second, p AS pressure_mpa, t AS temp_hot_c,
       false AS interpolated
FROM points WHERE ts_epoch = floor(ts_epoch)
UNION ALL
SELECT reactor_id, tick, p + (next_p - p) * ((tick - ts_epoch) / (next_epoch - ts_epoch)),
       t + (next_t - t) * ((tick - ts_epoch) / (next_epoch - ts_epoch)), true
FROM grid
"""

ROLLING_ANOMALIES = f"""
SELECT seq, sensor, reactor_id, value AS signal_value, avg(value) OVER w AS baseline_mean,
       stddev_samp(value) OVER w AS baseline_sd, (value - baseline_mean) / baseline_sd AS z_score
FROM ({_SIGNALS}) WHERE {HAS_REACTOR_AND_TIME} AND isfinite(value)
WINDOW w AS (PARTITION BY reactor_id, sensor ORDER BY ts_epoch
             RANGE BETWEEN 60 PRECEDING AND CURRENT ROW EXCLUDE GROUP)
QUALIFY count(value) OVER w >= 20 AND min(value) OVER w < max(value) OVER w AND abs(z_score) > 4
"""

PRESSURE_DRIFT_SUMS = f"""
WITH RECURSIVE offsets AS MATERIALIZED (
    SELECT seq, reactor_id, ts_epoch, round(pressure_mpa * 1000)::BIGINT - 15070 AS d,
           row_number() OVER w AS turn
    FROM readings WHERE {HAS_REACTOR_AND_TIME} AND isfinite(pressure_mpa) {TIME_ORDER_WINDOW}),
sums AS (
    SELECT DISTINCT reactor_id, 0::BIGINT AS turn, 0::BIGINT AS up, 0::BIGINT AS down FROM offsets
    UNION ALL
    SELECT o.reactor_id, o.turn, greatest(0, if(greatest(up, down) > 5000, 0, up) + d - 50),
           greatest(0, if(greatest(up, down) > 5000, 0, down) - d - 50)
    FROM sums s JOIN offsets o ON o.reactor_id = s.reactor_id AND o.turn = s.turn + 1)
SELECT seq, reactor_id, ts_epoch, if(up > 5000, 'UP', 'DOWN') AS direction,
       greatest(up, down) AS drift_sum
FROM sums JOIN offsets USING (reactor_id, turn) WHERE drift_sum > 5000
"""

SENSOR_CORRELATIONS = f"""
WITH measured AS (
    SELECT *, list_position({list(SCORED_SENSORS)}, sensor) AS place
    FROM ({unpivot_sensors(SCORED_SENSORS)})),
paired AS (
    SELECT reactor_id, a.sensor AS sensor_a, b.sensor AS sensor_b,
           if(isfinite(a.value) AND isfinite(b.value), a.value, NULL) AS x,
           if(x IS NULL, NULL, b.value) AS y
    FROM measured a JOIN measured b USING (seq, reactor_id) WHERE a.place < b.place)
SELECT reactor_id, sensor_a, sensor_b, count(x) AS pairs,
       if(pairs >= 30 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired GROUP BY reactor_id, sensor_a, sensor_b
"""

FREQUENT_OPERATING_POINTS = """
SELECT TRY_CAST(floor(pressure_mpa * 10) AS BIGINT) AS pressure_cell,
       TRY_CAST(floor(temp_hot_c) AS BIGINT) AS temp_cell,
       TRY_CAST(floor(neutron_flux_pct / 5) AS BIGINT) AS flux_cell, count(*) AS events
FROM readings WHERE pressure_cell IS NOT NULL AND temp_cell IS NOT NULL AND flux_cell IS NOT NULL
GROUP BY pressure_cell, temp_cell, flux_cell QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""

CLIPPED_SETPOINTS = f"""
WITH RECURSIVE passes AS (
    SELECT reactor_id, sensor, count(*) AS value_count, 0::BIGINT AS rounds, list(value) AS kept
    FROM ({_SIGNALS}) WHERE reactor_id IS NOT NULL AND isfinite(value)
    GROUP BY reactor_id, sensor HAVING value_count >= 30
    UNION ALL
    SELECT reactor_id, sensor, value_count, rounds + 1, near
    FROM (SELECT *, [value FOR value IN kept IF abs(value - mean) <= 2.5 * sd + 1e-9] AS near
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS sd FROM passes))
    WHERE rounds < 20 AND len(near) < len(kept))
SELECT reactor_id, sensor, value_count, len(kept) AS kept_count, rounds, list_avg(kept) AS setpoint,
       list_stddev_pop(kept) AS spread
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY reactor_id, sensor)
"""

POWER_CALIBRATION = """
WITH points AS (
    SELECT reactor_id, neutron_flux_pct AS x, power_mwe AS y FROM readings
    WHERE isfinite(x) AND isfinite(y)),
fits AS (
    SELECT reactor_id, count(*) AS events, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM points GROUP BY reactor_id HAVING events >= 30 AND min(x) < max(x))
SELECT fits.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM fits JOIN points USING (reactor_id) GROUP BY ALL
"""
