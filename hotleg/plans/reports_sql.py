"""DuckDB reference queries for the jobs in :mod:`hotleg.plans.reports`."""

from collections.abc import Sequence

from hotleg.plans.incidents_sql import TIME_ORDER_WINDOW
from hotleg.plans.ingest_sql import IS_VALID_EPOCH, nan_to_null
from hotleg.plans.scoring_sql import SCORED
from hotleg.plans.trends_sql import BREACHES
from hotleg.schema import SCORED_SENSORS

UTC_DAY = "DATE '1970-01-01' + (floor(ts_epoch)::BIGINT // 86400)::INT"


def unpivot_sensors(sensors: Sequence[str]) -> str:
    """Build a query that unpivots readings into ``sensor`` and ``value`` columns."""
    return f"""SELECT seq, reactor_id, ts_epoch, unnest({list(sensors)}) AS sensor,
                      unnest([{", ".join(sensors)}])::DOUBLE AS value FROM readings"""


def _mean_sql(sensor: str, scale: int) -> str:
    millionths = f"(TRY_CAST({sensor}::VARCHAR AS DECIMAL(30, 6)) * 1000000)::HUGEINT"
    total = f"sum({millionths})"
    divisor = f"count({millionths}) * {10 ** (6 - scale)}"
    scaled_mean = f"sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor}))"
    return f"({scaled_mean})::DOUBLE / {10**scale}"


def _min_max_sql(agg_func: str, sensor: str, scale: int) -> str:
    agg_expr = f"{agg_func}({sensor}) FILTER (isfinite({sensor}))"
    return f"({agg_expr})::VARCHAR::DECIMAL(30, {scale})::VARCHAR::DOUBLE"


def build_window_stats_query(source: str) -> str:
    """Build a query that computes ten metrics per reactor and 30-second window of ``source``."""
    return f"""
    SELECT reactor_id, make_timestamp(slot * 30000000) AS window_start,
           make_timestamp((slot + 1) * 30000000) AS window_end,
           {_mean_sql("neutron_flux_pct", 2)} AS avg_flux, {_mean_sql("pressure_mpa", 3)} AS avg_pressure,
           {_min_max_sql("max", "pressure_mpa", 3)} AS max_pressure,
           {_min_max_sql("min", "pressure_mpa", 3)} AS min_pressure,
           {_mean_sql("temp_hot_c", 2)} AS avg_temp_hot,
           {_min_max_sql("max", "temp_hot_c", 2)} AS max_temp_hot,
           {_mean_sql("radiation_usvh", 4)} AS avg_radiation,
           {_min_max_sql("max", "radiation_usvh", 4)} AS max_radiation,
           {_mean_sql("power_mwe", 2)} AS avg_power_mwe, count(reactor_id) AS events_count
    FROM (SELECT *, floor(ts_epoch)::BIGINT // 30 AS slot FROM {source} WHERE {IS_VALID_EPOCH})
    GROUP BY reactor_id, slot
    """


WINDOW_STATS = build_window_stats_query("readings")

WINDOW_ROLLUP_TIERS = f"""
SELECT tier_s, reactor_id,
       make_timestamp(floor(ts_epoch)::BIGINT // tier_s * tier_s * 1000000) AS window_start, sensor,
       count(*) AS value_count, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value, last(value ORDER BY ts_epoch, seq) AS closing_value
FROM (SELECT *, unnest([300, 3600, 86400])::BIGINT AS tier_s FROM ({unpivot_sensors(SCORED_SENSORS)}))
WHERE reactor_id IS NOT NULL AND {IS_VALID_EPOCH} AND isfinite(value) GROUP BY ALL
"""

_DAILY_AGGREGATES = """
count(DISTINCT reactor_id) AS reactors, sum(lasts) AS covered_s,
sum(if(is_alert, lasts, 0)) AS alert_s,
sum(if(isfinite(power_mwe), power_mwe * lasts / 3600, 0)) AS energy_mwh,
sum(if(isfinite(radiation_usvh), radiation_usvh * lasts / 3600, 0)) AS dose_usv
"""

FLEET_DAILY_REPORT = f"""
WITH timed AS (
    SELECT reactor_id, is_alert, power_mwe, radiation_usvh, {UTC_DAY} AS day,
           coalesce(site, 'UNKNOWN') AS site, coalesce(grid_zone, 'UNKNOWN') AS grid_zone,
           lead(ts_epoch) OVER w - ts_epoch AS dt, if(dt <= 5, dt, 0) AS lasts
    FROM ({SCORED}) LEFT JOIN reactors USING (reactor_id)
    WHERE reactor_id IS NOT NULL AND {IS_VALID_EPOCH} {TIME_ORDER_WINDOW})
SELECT day, 'SITE' AS scope, grid_zone, site, {_DAILY_AGGREGATES} FROM timed GROUP BY day, grid_zone, site
UNION ALL SELECT day, 'ZONE', grid_zone, NULL, {_DAILY_AGGREGATES} FROM timed GROUP BY day, grid_zone
UNION ALL SELECT day, 'FLEET', NULL, NULL, {_DAILY_AGGREGATES} FROM timed GROUP BY day
"""

RISKIEST_REACTORS_DAILY = f"""
WITH corrected AS (
    SELECT *, {UTC_DAY} AS day FROM ({SCORED}) WHERE reactor_id IS NOT NULL AND {IS_VALID_EPOCH}
    QUALIFY seq = max(seq) OVER (PARTITION BY reactor_id, ts_epoch))
SELECT day, row_number() OVER (PARTITION BY day ORDER BY sum(score) DESC, reactor_id) AS place,
       reactor_id, sum(score)::BIGINT AS total_score, max(score) AS peak_score, count(*) AS events
FROM corrected GROUP BY day, reactor_id HAVING total_score > 0 QUALIFY place <= 3
"""

UNIT_LIMIT_BREACHES = f"""
WITH limited AS (
    SELECT r.*, u.reactor_id IS NOT NULL AS registered,
           if(isfinite(pressure_low_mpa), pressure_low_mpa, 13) AS pressure_low_mpa,
           if(isfinite(pressure_high_mpa), pressure_high_mpa, 17) AS pressure_high_mpa,
           if(isfinite(temp_high_c), temp_high_c, 320) AS temp_high_c
    FROM readings r LEFT JOIN reactors u ON r.reactor_id = u.reactor_id)
SELECT reactor_id, registered, pressure_low_mpa, pressure_high_mpa, temp_high_c, count(*) AS events,
       count(*) FILTER (pressure_mpa <= pressure_low_mpa
                        OR {nan_to_null("pressure_mpa")} >= pressure_high_mpa
                        OR {nan_to_null("temp_hot_c")} >= temp_high_c) AS own_breaches,
       count(*) FILTER ({BREACHES} <> '') AS standard_breaches
FROM limited WHERE reactor_id IS NOT NULL GROUP BY ALL
"""

REACTOR_RELIABILITY = """
WITH observed AS (
    SELECT reactor_id, ts_epoch AS since,
           lead(ts_epoch) OVER (PARTITION BY reactor_id ORDER BY ts_epoch) AS till
    FROM readings WHERE reactor_id IS NOT NULL AND isfinite(ts_epoch)
    QUALIFY till > since AND till - since <= 5),
noted AS (
    SELECT *, start_epoch > max(end_epoch) OVER (
        PARTITION BY reactor_id ORDER BY start_epoch, label_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_new
    FROM fault_labels
    WHERE isfinite(start_epoch) AND isfinite(end_epoch) AND start_epoch < end_epoch),
failed AS (
    SELECT reactor_id, min(start_epoch) AS began, max(end_epoch) AS ended
    FROM (SELECT *, count(*) FILTER (is_new) OVER w AS n
          FROM noted WINDOW w AS (PARTITION BY reactor_id ORDER BY start_epoch))
    GROUP BY reactor_id, n),
seen AS (
    SELECT reactor_id, began, ended, sum(least(ended, till) - greatest(began, since)) AS shared_s
    FROM failed JOIN observed USING (reactor_id) WHERE began < till AND since < ended GROUP BY ALL)
SELECT reactor_id, observed_s, coalesce(sum(shared_s), 0) AS faulty_s, count(began) AS failures,
       avg(ended - began) AS mean_repair_s,
       (observed_s - faulty_s) / nullif(failures, 0) AS mean_uptime_s,
       1 - faulty_s / observed_s AS availability
FROM (SELECT reactor_id, sum(till - since) AS observed_s FROM observed GROUP BY reactor_id)
LEFT JOIN seen USING (reactor_id) GROUP BY reactor_id, observed_s
"""
