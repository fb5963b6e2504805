"""Jobs that analyse the safety controller and operator commands."""

from pyspark.sql import DataFrame, SparkSession

from hotleg.operators import alerts, backtests, control, log_lines, settings
from hotleg.operators.trends import order_by_arrival
from hotleg.schema import REACTOR, SEQ, TIME
from hotleg.sources.storage import resolve_output_dir
from hotleg.sources.tables import read_table, write_table


def guarded_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute controller inputs: the warm-up count and slopes guarded against short intervals."""
    return control.compute_guarded_rates(read_table(spark, data_dir, "readings"))


def safety_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which safety action each reading triggers, or which actions it would release."""
    return control.evaluate_safety_triggers(read_table(spark, data_dir, "readings"))


def safety_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the controller's state after every archived reading."""
    states = control.compute_safety_states(read_table(spark, data_dir, "readings"))
    return states.rows.select(SEQ, REACTOR, TIME, "is_warmup", "state")


def safety_commands_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived readings to reproduce the commands the controller would have sent."""
    return control.build_command_log(read_table(spark, data_dir, "readings"))


def current_safety_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reactor's latest safety command as of the end of the archive."""
    return control.get_current_actions(
        control.build_command_log(read_table(spark, data_dir, "readings"))
    )


def monitoring_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the controller's status feed for readings with no active safety action."""
    return control.compute_monitoring_status(read_table(spark, data_dir, "readings"))


def safety_action_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each safety action interval with its sensor statistics and the action that followed."""
    return control.compute_action_intervals(read_table(spark, data_dir, "readings"))


def controller_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the controller on a 3x3 grid of steam-dump thresholds around the defaults."""
    readings = read_table(spark, data_dir, "readings")
    return control.sweep_dump_thresholds(
        readings, pressures=(15.3, 15.5, 15.7), slopes=(0.04, 0.06, 0.08)
    )


def controller_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where risk scoring raises an alert but no safety action is active."""
    return backtests.find_blind_spots(read_table(spark, data_dir, "readings"))


def control_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate operators' partial updates and write the reactor's full settings after each one."""
    history = settings.control_settings(read_table(spark, data_dir, "control_commands"))
    return write_table(
        history, f"{resolve_output_dir(spark, out_dir, 'control_settings')}/settings"
    )


def merged_control_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge operator and controller commands and write the resulting settings history.

    Controller shutdowns block rod commands.
    """
    auto_commands = control.build_command_series(
        read_table(spark, data_dir, "readings")
    ).rows
    history = settings.merged_settings(
        read_table(spark, data_dir, "control_commands"), auto_commands
    )
    output_path = resolve_output_dir(spark, out_dir, "merged_control_settings")
    return write_table(history, f"{output_path}/settings")


def readings_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the commanded settings in effect at its timestamp."""
    history = settings.control_settings(read_table(spark, data_dir, "control_commands"))
    return settings.attach_settings(
        read_table(spark, data_dir, "readings").select(SEQ, REACTOR, TIME), history
    )


def scram_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the readings around every manual emergency shutdown for post-trip review."""
    context_readings = settings.scram_context(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "control_commands"),
    )
    return write_table(
        context_readings,
        f"{resolve_output_dir(spark, out_dir, 'scram_context')}/review",
    )


def rod_command_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the neutron flux response to each change in commanded rod position."""
    return settings.rod_response(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "control_commands"),
    )


def operator_log_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write trend alerts and safety commands as one readable, ordered log per reactor."""
    readings = read_table(spark, data_dir, "readings")
    series = order_by_arrival(readings, (), *control.CONTROL_SENSORS).settled()
    log = log_lines.build_operator_log(
        alerts.trend_alerts(series), control.build_command_series(series).rows
    )
    log_lines.render_log_text(log).write.text(
        f"{resolve_output_dir(spark, out_dir, 'operator_log_lines')}/log"
    )
    return log
