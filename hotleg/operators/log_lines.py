"""Human-readable log lines for readings, scores, alerts and commands.

Lines use event time rather than processing time, so a replay produces the same log.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from hotleg.functions.columns import arrival_order_columns, alias_columns, translate
from hotleg.functions.text import format_fixed, concat_text, format_signed
from hotleg.functions.times import clock_time, iso_time
from hotleg.operators.series import Series
from hotleg.schema import (
    FLUX,
    POWER,
    PRESSURE,
    RADIATION,
    REACTOR,
    SEQ,
    TEMPERATURE,
    TIME,
)
from hotleg.sources.storage import checkpoint_to_shared_dir

COMMAND_CHANNEL = "COMMAND"

# Message prefixes, keyed by channel suffix.
_HEADLINES = {
    "ALERT": "Hard limit breached",
    "WARN": "Heading for a limit",
    "OK": "Returning to the setpoint",
    "STABLE": "Settled in the stable band",
    "COMMAND": "Safety command",
}


def format_reading_line() -> Column:
    """Format a reading's time, flux, power output and status."""
    return concat_ws(
        " | ",
        clock_time(TIME),
        concat_text("flux ", _format_sensor(FLUX, 3), " %"),
        concat_text("output ", _format_sensor(POWER, 2), " MW"),
        sanitize_log_text(col("status")),
    )


def format_score_line() -> Column:
    """Format a routed score with pressure and temperature; warnings add radiation and rules."""
    score_text = concat_text(
        col("route"), " [", col("risk_level"), "] score=", col("score").cast("string")
    )
    sensor_text = concat_text(
        "P=", _format_sensor(PRESSURE, 2), "MPa T=", _format_sensor(TEMPERATURE, 1), "C"
    )
    warning_text = concat_text(
        " Rad=", _format_sensor(RADIATION, 4), " | Rules: ", col("triggered_rules")
    )
    return concat_text(
        score_text,
        " | ",
        sensor_text,
        when(col("route") == "WARNING", warning_text).otherwise(""),
    )


def format_event_line() -> Column:
    """Format an alert or command, omitting null fields."""
    return concat_ws(
        " | ",
        translate(substring_index("channel", "_", -1), _HEADLINES),
        "severity",
        "breaches",
        "action",
        "reason",
        concat_text("value ", format_fixed("signal_value", 2)),
        concat_text("slope ", format_signed("slope", 3), "/s"),
        concat_text("limit in ", format_fixed("eta_s", 1), " s"),
    )


def sanitize_log_text(text: Column) -> Column:
    """Replace line breaks in untrusted text with spaces to keep each event on one log line."""
    return regexp_replace(text, r"\R", " ")


def format_status_line() -> Column:
    """Format a controller status row: warm-up progress, or sensor values and slopes."""
    return concat_ws(
        " | ",
        "phase",
        concat_text(col("remaining").cast("string"), " readings to go"),
        concat_text("P=", _format_sensor(PRESSURE, 2), "MPa"),
        concat_text(format_signed("pressure_slope", 3), "MPa/s"),
        concat_text("T=", format_fixed(TEMPERATURE, 1), "C"),
        concat_text(format_signed("temp_slope", 2), "C/s"),
        concat_text("Rad=", format_fixed(RADIATION, 4)),
    )


def format_console_lines(rows: DataFrame, message: Column) -> DataFrame:
    """Prefix each row's message with its time and reactor, sorted by latest arrival first."""
    line = concat_ws(" ", clock_time(TIME), sanitize_log_text(col(REACTOR)), message)
    return rows.orderBy(*map(desc, arrival_order_columns(rows))).select(
        line.alias("line")
    )


def normalize_log_events(*alerts_or_commands: DataFrame) -> DataFrame:
    """Union alerts and commands into the schema that :func:`format_event_line` expects."""
    null_col = lit(None)
    default_cols = dict.fromkeys(
        ("severity", "breaches", "action", "reason"), null_col.cast("string")
    )
    default_cols |= dict.fromkeys(
        ("signal_value", "slope", "eta_s"), null_col.cast("double")
    )
    default_cols["channel"] = lit(COMMAND_CHANNEL)

    def align_schema(rows: DataFrame) -> DataFrame:
        existing_cols = {
            name: col(name) for name in default_cols if name in rows.columns
        }
        return rows.select(
            REACTOR,
            *arrival_order_columns(rows),
            TIME,
            *alias_columns(default_cols | existing_cols)
        )

    return reduce(DataFrame.unionByName, map(align_schema, alerts_or_commands))


def build_operator_log(alerts: DataFrame, commands: DataFrame) -> DataFrame:
    """Combine trend alerts and safety commands into one numbered log per reactor."""
    events_df = checkpoint_to_shared_dir(normalize_log_events(alerts, commands))
    return (
        Series.of(events_df, REACTOR, [SEQ, "channel"])
        .numbered("line_no")
        .rows.select(
            SEQ,
            "channel",
            REACTOR,
            "line_no",
            iso_time(TIME).alias("iso_time"),
            clock_time(TIME).alias("clock_time"),
            format_event_line().alias("message"),
        )
    )


def render_log_text(log: DataFrame) -> DataFrame:
    """Render the log as text lines, sorted by reactor and line number across output files."""
    line_no = col("line_no").cast("string")
    line = concat_ws(
        " ", sanitize_log_text(col(REACTOR)), line_no, "iso_time", "channel", "message"
    )
    return log.orderBy(REACTOR, "line_no").select(line.alias("line"))


def _format_sensor(sensor: str, decimals: int) -> Column:
    return coalesce(format_fixed(sensor, decimals), lit("?"))
