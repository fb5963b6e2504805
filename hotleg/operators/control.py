"""The automatic safety controller: four states with priorities and hysteresis.

The state machine needs no row-by-row evaluation, because a trigger overrides any state. The state
before a reading depends only on the last trigger and on whether that action was released
afterwards, both of which are running aggregates.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from hotleg.functions.columns import (
    arrival_order_columns,
    first_match,
    is_true,
    alias_columns,
    explode_records,
    sum_of,
    translate,
)
from hotleg.functions.numbers import comparable, finite_or_null
from hotleg.operators.series import Series, max_fold, latest, min_fold, total
from hotleg.operators.trends import order_by_arrival, with_slopes
from hotleg.plant import (
    EMERGENCY_BORON,
    NONE,
    SCRAM,
    SLOPE_WINDOW_ROWS,
    DEFAULT_POLICY,
    STEAM_DUMP,
    ControlPolicy,
)
from hotleg.schema import (
    FLOW,
    FLUX,
    PRESSURE,
    RADIATION,
    REACTOR,
    SEQ,
    TEMPERATURE,
    TIME,
)

CONTROL_SENSORS = (PRESSURE, TEMPERATURE, RADIATION, FLOW, FLUX)
COMMAND_COLUMNS = (SEQ, REACTOR, TIME, "previous_action", "action", "reason")

# Reason codes for triggering and releasing each action. A SCRAM is never released automatically.
TRIGGER_REASONS = {
    SCRAM: "COOLING_LOST",
    STEAM_DUMP: "PRESSURE_SURGE",
    EMERGENCY_BORON: "LEAK_DETECTED",
}
RELEASE_REASONS = {STEAM_DUMP: "PRESSURE_SAFE", EMERGENCY_BORON: "FLUX_SAFE"}

_SLOPES = {"pressure_slope": PRESSURE, "temp_slope": TEMPERATURE}


def prepare_controller_inputs(
    readings: DataFrame | Series,
    policy: ControlPolicy = DEFAULT_POLICY,
    *extra_cols: str,
) -> Series:
    """Number each reactor's valid readings by arrival, flag warm-up rows and add slopes.

    Slopes over less than ``policy.min_slope_s`` are mostly noise, so they are set to 0.
    """
    valid_readings = order_by_arrival(readings, CONTROL_SENSORS, *extra_cols)
    slope_series = with_slopes(valid_readings, _SLOPES).numbered("reading_no")
    is_slope_reliable = col("dt") >= policy.min_slope_s
    return slope_series.with_columns(
        is_warmup=col("reading_no") <= policy.warmup_rows,
        remaining=greatest(policy.warmup_rows - col("reading_no"), lit(0)),
        **{name: when(is_slope_reliable, col(name)).otherwise(0.0) for name in _SLOPES},
    )


def trigger(policy: ControlPolicy = DEFAULT_POLICY) -> Column:
    """Return the highest-priority action an input triggers; null if none or during warm-up.

    Spark orders NaN above every number, so only greater-than comparisons need a NaN guard.
    """
    slope = col("pressure_slope")
    is_low_flow = col(FLOW) < policy.scram_flow
    is_overheated = comparable(TEMPERATURE) > policy.scram_temperature
    is_surging = (comparable(PRESSURE) > policy.dump_pressure) | (
        slope > policy.dump_slope
    )
    is_leaking = (slope <= policy.leak_slope) & (
        comparable(RADIATION) >= policy.leak_radiation
    )
    return first_match(
        [
            (col("is_warmup"), None),
            (is_low_flow | is_overheated, SCRAM),
            (is_surging & (col(RADIATION) < policy.leak_radiation), STEAM_DUMP),
            (is_leaking | (col(PRESSURE) < policy.leak_pressure), EMERGENCY_BORON),
        ]
    )


def releases(policy: ControlPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return each action's release condition, which applies only if no trigger fires."""
    return {
        STEAM_DUMP: is_true(comparable(PRESSURE) <= policy.dump_release_pressure),
        EMERGENCY_BORON: is_true(comparable(FLUX) <= policy.boron_release_flux),
    }


def with_states(
    inputs: Series,
    triggers: Sequence[Column],
    policy: ControlPolicy,
    thinned: bool = False,
) -> Series:
    """Add the controller's ``previous_state`` and ``state`` to each input row.

    Each trigger defines a controller variant. All variants share the release conditions of
    ``policy`` and run in one pass, producing one row per input and zero-based ``variant``.

    An input with the same trigger and release results as the previous one cannot change the state.
    With ``thinned``, such inputs are collapsed into a ``repeats`` count, and the sensor columns
    are dropped.
    """
    trigger_cols = {f"_called_{variant}": expr for variant, expr in enumerate(triggers)}
    release_cols = {
        f"_ends_{action}": condition for action, condition in releases(policy).items()
    }
    evaluated = inputs.with_columns(**trigger_cols, **release_cols)
    if thinned:
        evaluated = (
            evaluated.select(TIME, *trigger_cols, *release_cols)
            .without_repeats(*trigger_cols, *release_cols)
            .settled()
        )

    sort_key = struct(*inputs.order) if len(inputs.order) > 1 else col(SEQ)
    running_aggs = {
        f"{name}_at": latest(when(col(name), sort_key)) for name in release_cols
    }
    for variant, name in enumerate(trigger_cols):
        running_aggs[f"_last_{variant}"] = latest(name)
        running_aggs[f"_since_{variant}"] = latest(when(isnotnull(name), sort_key))
    fields = ("_called", "_last", "_since")
    variants = explode_records(
        {
            "variant": lit(variant),
            **{field: col(f"{field}_{variant}") for field in fields},
        }
        for variant in range(len(triggers))
    )
    released_at = translate(
        "_last", {action: col(f"_ends_{action}_at") for action in RELEASE_REASONS}
    )
    should_release = translate(
        "previous_state", {action: col(f"_ends_{action}") for action in RELEASE_REASONS}
    )
    was_idle = isnull("_last") | (released_at > col("_since"))
    return inputs.with_rows(
        evaluated.preceding(**running_aggs)
        .rows.select("*", variants)
        .withColumn("previous_state", when(was_idle, NONE).otherwise(col("_last")))
        .withColumn(
            "state", coalesce("_called", when(should_release, NONE), "previous_state")
        )
        .drop(*trigger_cols, *release_cols, *running_aggs, *fields)
    )


def compute_safety_states(
    readings: DataFrame, policy: ControlPolicy = DEFAULT_POLICY, *extra_cols: str
) -> Series:
    """Return the controller inputs with ``previous_state`` and ``state`` for each valid reading."""
    return with_states(
        prepare_controller_inputs(readings, policy, *extra_cols),
        [trigger(policy)],
        policy,
    )


def get_state_transitions(states: Series) -> Series:
    """Return the command and reason for each controller state transition."""
    reason = coalesce(
        translate("state", TRIGGER_REASONS),
        translate("previous_state", RELEASE_REASONS),
    )
    command_cols = {
        "previous_action": col("previous_state"),
        "action": col("state"),
        "reason": reason,
    }
    return states.where(_has_state_changed()).select(TIME, *alias_columns(command_cols))


def compute_guarded_rates(
    readings: DataFrame, policy: ControlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each valid reading's row number, warm-up progress and finite guarded slopes."""
    inputs = prepare_controller_inputs(readings, policy).rows
    slopes = [finite_or_null(name).alias(name) for name in _SLOPES]
    return inputs.select(SEQ, REACTOR, "reading_no", "is_warmup", "remaining", *slopes)


def evaluate_safety_triggers(
    readings: DataFrame, policy: ControlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate trigger and release conditions for each reading after warm-up, ignoring state."""
    inputs = prepare_controller_inputs(readings, policy).rows
    evaluated_df = inputs.where(~col("is_warmup")).withColumn(
        "trigger_action", trigger(policy)
    )
    has_no_trigger = isnull("trigger_action")
    release_conditions = releases(policy)
    return evaluated_df.select(
        SEQ,
        REACTOR,
        "trigger_action",
        translate("trigger_action", TRIGGER_REASONS).alias("reason"),
        (has_no_trigger & release_conditions[STEAM_DUMP]).alias("releases_dump"),
        (has_no_trigger & release_conditions[EMERGENCY_BORON]).alias("releases_boron"),
    )


def build_command_series(
    readings: DataFrame | Series, policy: ControlPolicy = DEFAULT_POLICY
) -> Series:
    """Build the ordered series of commands that the controller emits for the readings."""
    inputs = prepare_controller_inputs(readings, policy)
    return get_state_transitions(
        with_states(inputs, [trigger(policy)], policy, thinned=True)
    )


def build_command_log(
    readings: DataFrame, policy: ControlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the command log; ``is_current`` flags each reactor's latest command."""
    commands_df = build_command_series(readings, policy).lead(_next=SEQ).rows
    return commands_df.select(*COMMAND_COLUMNS, isnull("_next").alias("is_current"))


def get_current_actions(
    commands: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return each reactor's latest command and command count, merging any ``earlier`` result."""
    sort_key = struct(
        lit(True).alias("is_new"), *arrival_order_columns(commands)
    ).alias("position")
    command_cols = (SEQ, TIME, "action", "reason")
    candidates_df = commands.select(
        REACTOR, *command_cols, sort_key, lit(1).alias("commands")
    )
    if earlier is not None:
        previous_df = earlier.withColumn("position", struct(lit(False).alias("is_new")))
        candidates_df = candidates_df.unionByName(previous_df, allowMissingColumns=True)
    latest_command = max_by(struct(*command_cols), "position").alias("newest")
    totals_df = candidates_df.groupBy(REACTOR).agg(
        latest_command, F.sum("commands").alias("commands")
    )
    return totals_df.select(REACTOR, "newest.*", "commands")


def compute_monitoring_status(
    readings: DataFrame, policy: ControlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the status feed: warm-up progress, then values and slopes while idle."""
    return build_status_feed(compute_safety_states(readings, policy).rows)


def build_status_feed(states: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the :func:`compute_monitoring_status` output from precomputed controller states."""
    idle_df = states.where(col("state") == NONE)
    is_warmup = col("is_warmup")
    metrics = {TEMPERATURE: col(TEMPERATURE), RADIATION: col(RADIATION)}
    metrics |= {name: finite_or_null(name) for name in _SLOPES}
    return idle_df.select(
        SEQ,
        REACTOR,
        TIME,
        when(is_warmup, "WARMUP").otherwise("MONITORING").alias("phase"),
        when(is_warmup, col("remaining")).alias("remaining"),
        PRESSURE,
        *[when(~is_warmup, value).alias(name) for name, value in metrics.items()],
        *extra_cols,
    )


def compute_action_intervals(
    readings: DataFrame, policy: ControlPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each action's active intervals with their bounds, next action and sensor extremes."""
    states = compute_safety_states(readings, policy)
    is_active = col("state") != NONE
    state_runs = states.where(is_active | _has_state_changed()).runs(
        _has_state_changed(),
        [TIME, "state"],
        events=total(lit(1)),
        min_pressure=min_fold(finite_or_null(PRESSURE)),
        max_pressure=max_fold(finite_or_null(PRESSURE)),
        max_temp_hot=max_fold(finite_or_null(TEMPERATURE)),
    )
    intervals_df = state_runs.lead(end_epoch=TIME, next_action="state").rows.where(
        is_active
    )
    return intervals_df.select(
        col(SEQ).alias("start_seq"),
        REACTOR,
        col("state").alias("action"),
        col(TIME).alias("start_epoch"),
        "end_epoch",
        (col("end_epoch") - col(TIME)).alias("duration_s"),
        "next_action",
        "events",
        "min_pressure",
        "max_pressure",
        "max_temp_hot",
    )


def sweep_dump_thresholds(
    readings: DataFrame,
    pressures: Sequence[float],
    slopes: Sequence[float],
    policy: ControlPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the controller's interventions for each pair of steam-dump thresholds.

    All variants share a single shuffle of the readings and process only the readings at which
    a trigger or release result may change for at least one of them.
    """
    threshold_pairs = [
        {"dump_pressure": p, "dump_slope": s} for p in pressures for s in slopes
    ]
    triggers = [trigger(replace(policy, **pair)) for pair in threshold_pairs]
    valid_readings = order_by_arrival(readings, CONTROL_SENSORS).spread()
    # Unlike row numbers, the warm-up flag and the slopes need only a bounded lookback.
    lookback_rows = max(policy.warmup_rows, SLOPE_WINDOW_ROWS)
    inputs = valid_readings.slice_by_slice(
        lambda rows, extra_col: prepare_controller_inputs(rows, policy, extra_col),
        lookback_rows,
    )
    states_df = with_states(
        _filter_threshold_crossings(inputs, pressures, slopes, policy), triggers, policy
    ).rows
    state_by_metric = {
        "scrams": SCRAM,
        "steam_dumps": STEAM_DUMP,
        "borations": EMERGENCY_BORON,
        "releases": NONE,
    }
    is_active = col("state") != NONE
    count_aggs = {
        **{
            name: count_if(_has_state_changed() & (col("state") == target_state))
            for name, target_state in state_by_metric.items()
        },
        "active_events": F.sum(when(is_active, col("repeats"))),
        "reactors": count_distinct(REACTOR),
    }
    counts_df = (
        states_df.where(is_active | _has_state_changed())
        .groupBy("variant")
        .agg(*alias_columns(count_aggs))
    )
    variants_df = readings.sparkSession.range(1).select(
        explode_records(
            {
                "variant": lit(variant),
                **{name: lit(float(value)) for name, value in pair.items()},
            }
            for variant, pair in enumerate(threshold_pairs)
        )
    )
    return (
        variants_df.join(counts_df, "variant", "left")
        .fillna(0, list(count_aggs))
        .drop("variant")
    )


def _filter_threshold_crossings(
    inputs: Series,
    pressures: Sequence[float],
    slopes: Sequence[float],
    policy: ControlPolicy,
) -> Series:
    """Collapse consecutive inputs that are equivalent for all threshold pairs, adding ``repeats``.

    A pair triggers the same action as the lowest pair if either of its thresholds is exceeded, and
    the same as the highest pair otherwise. Those two triggers and the exceeded thresholds therefore
    determine the trigger for every pair.
    """
    trigger_cols = {
        name: trigger(
            replace(policy, dump_pressure=agg_fn(pressures), dump_slope=agg_fn(slopes))
        )
        for name, agg_fn in (("_lowest", min), ("_highest", max))
    }
    triggers_differ = ~col("_lowest").eqNullSafe(col("_highest"))

    def count_exceeded(name: str, thresholds: Sequence[float]) -> Column:
        count = sum_of(
            is_true(comparable(name) > threshold).cast("int")
            for threshold in thresholds
        )
        return when(triggers_differ, count)

    comparison_cols = {
        "_pressures": count_exceeded(PRESSURE, pressures),
        "_slopes": count_exceeded("pressure_slope", slopes),
        **{
            f"_ends_{action}": condition
            for action, condition in releases(policy).items()
        },
    }
    deduplicated = (
        inputs.with_columns(**trigger_cols)
        .with_columns(**comparison_cols)
        .without_repeats(*trigger_cols, *comparison_cols)
    )
    return deduplicated.select(
        *CONTROL_SENSORS, "pressure_slope", "is_warmup", "repeats"
    ).settled()


def _has_state_changed() -> Column:
    return col("state") != col("previous_state")
