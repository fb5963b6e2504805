"""Fleet-wide reports by day, site and grid zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    row_number,
    when,
    xxhash64,
)

from hotleg.functions.columns import first_match, is_true, alias_columns, all_not_null
from hotleg.functions.numbers import comparable, finite_or_null
from hotleg.functions.times import is_valid_epoch, utc_day, whole_seconds
from hotleg.operators.joins import lookup_join
from hotleg.operators.timeline import MAX_STEP_S, build_timeline
from hotleg.operators.trends import is_breach
from hotleg.plant import PRESSURE_SIGNAL, TEMPERATURE_SIGNAL, UNKNOWN
from hotleg.schema import POWER, PRESSURE, RADIATION, REACTOR, SEQ, TEMPERATURE, TIME
from hotleg.sources.tables import DAY

_HOUR_S = 3600
# 2**14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def attach_sites(
    rows: DataFrame, registry: DataFrame, spread_by: str = SEQ
) -> DataFrame:
    """Add ``site`` and ``grid_zone`` from the reactor registry, defaulting to UNKNOWN."""
    sites_df = registry.select(REACTOR, "site", "grid_zone")
    return lookup_join(rows, sites_df, [REACTOR], spread_by).fillna(
        UNKNOWN, ["site", "grid_zone"]
    )


def build_daily_report(
    scored_readings: DataFrame, registry: DataFrame, max_step_s: float = MAX_STEP_S
) -> DataFrame:
    """Aggregate daily covered time, alert time, energy and dose at site, zone and fleet level.

    A reading's duration is the time until the next one, or 0 if that gap exceeds ``max_step_s``,
    so duplicates and outages do not inflate the totals.
    """
    series = build_timeline(
        scored_readings.where(is_valid_epoch(TIME)), "is_alert", POWER, RADIATION
    )
    step_s = col("_next_time") - col(TIME)
    duration_s = when(step_s <= max_step_s, step_s).otherwise(0.0)

    def integrate_hourly_rate(sensor: str) -> Column:
        return coalesce(finite_or_null(sensor), lit(0.0)) * (duration_s / _HOUR_S)

    metrics = {
        "covered_s": duration_s,
        "alert_s": when(col("is_alert"), duration_s).otherwise(0.0),
        "energy_mwh": integrate_hourly_rate(POWER),
        "dose_usv": integrate_hourly_rate(RADIATION),
    }
    sum_aggs = [F.sum(name).alias(name) for name in metrics]
    metrics_df = series.lead(_next_time=TIME).rows.withColumns(metrics)
    reactor_totals_df = metrics_df.groupBy(REACTOR, utc_day(TIME).alias(DAY)).agg(
        *sum_aggs
    )
    scope = first_match(
        [(grouping("site") == 0, "SITE"), (grouping("grid_zone") == 0, "ZONE")], "FLEET"
    )
    group_cols = [DAY, "grid_zone", "site"]
    return (
        attach_sites(reactor_totals_df, registry, DAY)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(scope.alias("scope"), count("*").alias("reactors"), *sum_aggs)
        .select(DAY, "scope", "grid_zone", "site", "reactors", *metrics)
    )


def rank_reactors_by_risk(scored_readings: DataFrame, k: int = 3) -> DataFrame:
    """Return each day's top ``k`` reactors by total score. Corrections supersede readings."""
    deduplicated_df = (
        scored_readings.where(all_not_null(REACTOR) & is_valid_epoch(TIME))
        .groupBy(REACTOR, TIME)
        .agg(max_by("score", SEQ).alias("score"))
    )
    totals_df = deduplicated_df.groupBy(utc_day(TIME).alias(DAY), REACTOR).agg(
        F.sum("score").alias("total_score"),
        F.max("score").alias("peak_score"),
        count("*").alias("events"),
    )
    rank_window = Window.partitionBy(DAY).orderBy(desc("total_score"), REACTOR)
    return (
        totals_df.where(col("total_score") > 0)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k)
        .select(
            DAY,
            col("place").cast("bigint"),
            REACTOR,
            "total_score",
            "peak_score",
            "events",
        )
    )


def count_unit_limit_breaches(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each reactor's breaches of its unit-specific and the standard hard limits."""
    default_limits = {
        "pressure_low_mpa": PRESSURE_SIGNAL.low,
        "pressure_high_mpa": PRESSURE_SIGNAL.high,
        "temp_high_c": TEMPERATURE_SIGNAL.high,
    }
    unit_limits_df = registry.select(
        REACTOR, lit(True).alias("registered"), *default_limits
    )
    limit_cols = {
        name: coalesce(finite_or_null(name), lit(value))
        for name, value in default_limits.items()
    }
    joined_df = lookup_join(
        readings.where(all_not_null(REACTOR)), unit_limits_df, [REACTOR], SEQ
    )
    enriched_df = joined_df.withColumns(
        {**limit_cols, "registered": is_true(col("registered"))}
    )
    is_unit_breach = (
        (comparable(PRESSURE) <= col("pressure_low_mpa"))
        | (comparable(PRESSURE) >= col("pressure_high_mpa"))
        | (comparable(TEMPERATURE) >= col("temp_high_c"))
    )
    return enriched_df.groupBy(REACTOR, "registered", *limit_cols).agg(
        count("*").alias("events"),
        count_if(is_unit_breach).alias("own_breaches"),
        count_if(is_breach()).alias("standard_breaches"),
    )


def estimate_reporting_coverage(
    readings: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate daily distinct counts of reporting reactors and covered reactor-seconds.

    HyperLogLog sketches keep the shuffle to a few kilobytes per task and day, and the count over
    the trailing days is a union of the daily sketches.
    """

    def build_sketch(*cols: Column | str) -> Column:
        return hll_sketch_agg(xxhash64(*cols), _HLL_PRECISION)

    daily_sketches_df = (
        readings.where(all_not_null(REACTOR) & is_valid_epoch(TIME))
        .groupBy(utc_day(TIME).alias(DAY))
        .agg(
            count("*").alias("events"),
            build_sketch(REACTOR).alias("seen"),
            hll_sketch_estimate(build_sketch(REACTOR, whole_seconds(TIME))).alias(
                "reactor_seconds"
            ),
        )
        .withColumn("reactors", hll_sketch_estimate("seen"))
        .withColumn("age", explode(lit(list(range(trailing_days)))))
    )
    same_day_aggs = {
        name: F.max(when(col("age") == 0, col(name)))
        for name in ("events", "reactors", "reactor_seconds")
    }
    trailing_count = hll_sketch_estimate(hll_union_agg("seen")).alias(
        f"reactors_{trailing_days}d"
    )
    return (
        daily_sketches_df.groupBy(date_add(DAY, "age").alias(DAY))
        .agg(*alias_columns(same_day_aggs), trailing_count)
        .where(all_not_null("events"))
    )
