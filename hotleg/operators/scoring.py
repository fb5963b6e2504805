"""Risk scoring as a single shuffle-free projection, shared by batch and streaming queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    struct,
    transform,
    when,
)

from hotleg.functions.columns import (
    ColumnOrName,
    to_column,
    first_match,
    is_true,
    alias_columns,
    sum_of,
)
from hotleg.functions.numbers import comparable
from hotleg.functions.text import join_matching_names
from hotleg.functions.times import format_utc
from hotleg.operators.payloads import has_member, parse_payloads
from hotleg.plant import (
    ALERT_LEVELS,
    LEVEL_UPPER_BOUNDS,
    NOMINAL_VALUES,
    RISK_LEVELS,
    DEFAULT_RULES,
    UNKNOWN,
    Rule,
)
from hotleg.schema import HISTORY_SENSORS, REACTOR, SCORED_SENSORS, SENSORS, SEQ, TIME

HISTORY_COLUMNS = (
    REACTOR,
    "score",
    "risk_level",
    "triggered_rules",
    *HISTORY_SENSORS,
    "received_at",
)


def with_rule_flags(
    events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> tuple[DataFrame, list[tuple[Rule, Column]]]:
    """Add a boolean column per rule and return the DataFrame with its ``(rule, flag)`` pairs.

    A null condition does not fire. SQL conditions are evaluated as written, with NaN or missing
    sensors treated as null, so a faulty sensor neither raises an alarm nor masks another
    sensor's.
    """
    column_names = {name.lower(): name for name in events.columns}
    backup_names = {
        column_names[name]: f"_raw_{name}" for name in SENSORS if name in column_names
    }
    sanitized = {
        name: comparable(name) if name in column_names else lit(None)
        for name in SENSORS
    }
    conditions = {f"_fires_{i}": rule.condition for i, rule in enumerate(rules)}
    sql_flags = {
        name: is_true(expr(cond))
        for name, cond in conditions.items()
        if isinstance(cond, str)
    }
    column_flags = {
        name: is_true(cond)
        for name, cond in conditions.items()
        if name not in sql_flags
    }
    flagged = (
        events.withColumns(
            {
                **{backup: col(name) for name, backup in backup_names.items()},
                **sanitized,
            }
        )
        .withColumns(
            {
                **sql_flags,
                **{name: col(backup) for name, backup in backup_names.items()},
            }
        )
        .drop(
            *backup_names.values(),
            *[name for name in SENSORS if name not in column_names],
        )
    )
    flags = list(zip(rules, map(col, conditions)))
    return flagged.withColumns(column_flags) if column_flags else flagged, flags


def evaluate_rules(
    events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``fired``, a struct with one flag per rule, named by the rule's id."""
    flagged, flags = with_rule_flags(events, rules)
    fired = struct(*[flag.alias(rule.id) for rule, flag in flags])
    return flagged.withColumn("fired", fired).drop(*[flag for _, flag in flags])


def risk_score(flags: Sequence[tuple[Rule, Column]]) -> Column:
    """Return the uncapped sum of the fired rules' points."""
    return sum_of(when(flag, rule.points).otherwise(0) for rule, flag in flags)


def risk_level(
    score: ColumnOrName, upper_bounds: Sequence[int] = LEVEL_UPPER_BOUNDS
) -> Column:
    """Return the lowest risk level whose upper bound the score does not exceed."""
    cases = zip(upper_bounds, RISK_LEVELS[:-1], strict=True)
    return first_match(
        [(to_column(score) <= bound, level) for bound, level in cases], RISK_LEVELS[-1]
    )


def score_events(
    events: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    upper_bounds: Sequence[int] = LEVEL_UPPER_BOUNDS,
) -> DataFrame:
    """Add ``score``, ``risk_level``, the evidence columns, and ``is_alert`` for HIGH and CRITICAL.

    ``triggered_rules`` holds the fired rules' comma-separated ids and ``details`` their
    pipe-separated descriptions, both in catalog order. ``evidence`` lists the same rules as
    ``[id, description]`` pairs.
    """
    flagged, flags = with_rule_flags(events, rules)
    evidence_pairs = [
        when(flag, lit([rule.id, rule.description])) for rule, flag in flags
    ]
    result_cols = {
        "score": risk_score(flags),
        "triggered_rules": join_matching_names((rule.id, flag) for rule, flag in flags),
        "details": join_matching_names(
            ((rule.description, flag) for rule, flag in flags), "|"
        ),
        "evidence": array_compact(array(*evidence_pairs)).cast("array<array<string>>"),
    }
    scored = flagged.withColumns(result_cols).drop(*[flag for _, flag in flags])
    is_alert = col("score") > upper_bounds[RISK_LEVELS.index(ALERT_LEVELS[0]) - 1]
    return scored.withColumns(
        {"risk_level": risk_level("score", upper_bounds), "is_alert": is_alert}
    )


def select_score_history(scored: DataFrame, order: str = SEQ) -> DataFrame:
    """Select the columns stored in the score history. Missing sensor values are not filled."""
    return scored.select(order, *HISTORY_COLUMNS)


def route_alerts(scored: DataFrame, levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Add ``route``: WARNING for the given levels, else OK."""
    return scored.withColumn(
        "route", when(col("risk_level").isin(*levels), "WARNING").otherwise("OK")
    )


def fill_defaults(
    events: DataFrame, defaults: Mapping[str, float] = NOMINAL_VALUES
) -> DataFrame:
    """Fill missing, null and NaN sensors with defaults, and count them in ``defaults_used``."""
    column_names = events.columns
    values = {
        name: comparable(name) if name in column_names else lit(None)
        for name in defaults
    }
    filled = {
        name: coalesce(value, lit(defaults[name])) for name, value in values.items()
    }
    defaults_used = sum_of(value.isNull().cast("int") for value in values.values())
    return events.withColumns({**filled, "defaults_used": defaults_used})


def prepare_scoring_input(readings: DataFrame) -> DataFrame:
    """Select the columns needed for scoring, filling all missing values except the event time."""
    metadata_cols = {
        REACTOR: coalesce(REACTOR, lit(UNKNOWN)),
        "event_text": format_utc(TIME),
    }
    return fill_defaults(readings).select(
        SEQ, *alias_columns(metadata_cols), *SCORED_SENSORS, "defaults_used"
    )


def score_requests(
    requests: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Score raw request bodies. Only JSON objects are ``accepted`` and given a score.

    The reactor defaults to UNKNOWN if the body has no reactor field.
    """
    field_types = {REACTOR: "string", **dict.fromkeys(SCORED_SENSORS, "double")}
    parsed = parse_payloads(requests, field_types).withColumnRenamed(
        "well_formed", "accepted"
    )
    accepted = col("accepted")
    default_reactor = when(accepted & ~has_member(col("payload"), REACTOR), UNKNOWN)
    scored = score_events(parsed, rules).withColumn(
        REACTOR, coalesce(REACTOR, default_reactor)
    )
    result_cols = ("score", "risk_level", "triggered_rules", "details", "evidence")
    return scored.withColumns({name: when(accepted, col(name)) for name in result_cols})


def build_score_responses(
    scored: DataFrame, order: str = SEQ, now: Column | None = None
) -> DataFrame:
    """Build one response per request, with the evidence as arrays and the scoring timestamp."""
    return scored.select(
        order,
        REACTOR,
        "score",
        "risk_level",
        transform("evidence", lambda pair: pair[0]).alias("triggered_rules"),
        transform("evidence", lambda pair: pair[1]).alias("details"),
        (current_timestamp() if now is None else now).alias("timestamp_api"),
    )
