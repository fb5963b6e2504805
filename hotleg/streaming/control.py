"""Streaming jobs for the safety controller and operator commands."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from hotleg.functions.columns import all_not_null
from hotleg.functions.numbers import comparable
from hotleg.operators import control, settings
from hotleg.operators.codec import encode_commands
from hotleg.operators.joins import join_within_window
from hotleg.operators.log_lines import (
    format_event_line,
    normalize_log_events,
    format_console_lines,
    format_status_line,
)
from hotleg.operators.series import Series
from hotleg.operators.timeline import filter_timeline_readings
from hotleg.plant import SLOPE_WINDOW_ROWS, DEFAULT_POLICY, ControlPolicy
from hotleg.schema import ARRIVAL, COMMAND_ID, REACTOR, RODS, SEQ, TIME
from hotleg.sources.storage import AtomicDirectory, cached
from hotleg.sources.topics import Topic
from hotleg.streaming.jobs import BatchHandler, StreamJob
from hotleg.streaming.memory import (
    IS_NEW,
    union_with_state,
    decode_stream_readings,
    select_state_rows,
)
from hotleg.streaming.sinks import (
    AppendTable,
    UpsertTable,
    to_unix_day,
    collect_distinct_days,
)

_READING_SCHEMA = "seq bigint, reactor_id string, ts_epoch double"
_STATE_SCHEMA = f"arrival bigint, {_READING_SCHEMA}, known_state string, " + ", ".join(
    f"{name} double" for name in control.CONTROL_SENSORS
)
_COMMAND_SCHEMA = f"arrival bigint, {_READING_SCHEMA}, previous_action string, action string, reason string"
_STATUS_SCHEMA = (
    f"arrival bigint, {_READING_SCHEMA}, phase string, remaining bigint, pressure_mpa double, "
    "temp_hot_c double, radiation_usvh double, pressure_slope double, temp_slope double"
)
_ACTION_SCHEMA = "reactor_id string, seq bigint, ts_epoch double, action string, reason string, commands bigint"
_SETTINGS_SCHEMA = (
    "reactor_id string, last_command_id bigint, rods_out double, boron double, fault string, "
    "safety_system string, commands bigint, blocked_commands bigint, aborted_commands bigint"
)
_CONFIRMATION_SCHEMA = (
    "command_id bigint, reactor_id string, ts_epoch double, confirmed boolean, "
    "confirming_seq bigint, delay_s double"
)


def build_safety_controller_job(
    messages: DataFrame,
    folder: str,
    topic: Topic,
    policy: ControlPolicy = DEFAULT_POLICY,
) -> StreamJob:
    """Build a controller job that logs ``commands`` and publishes them, keyed by reactor."""
    marker_dir = AtomicDirectory(messages.sparkSession, f"{folder}/published")

    def publish_commands(commands: DataFrame, batch_id: int) -> None:
        (first_seq,) = commands.agg(F.min(SEQ)).first()
        delivery_id = f"commands-{batch_id:012d}-{first_seq}"
        if first_seq is not None and not marker_dir.has(delivery_id):
            topic.publish(encode_commands(commands), delivery_id)
            marker_dir.create(delivery_id)

    return _build_controller_job(messages, folder, policy, publish_commands)


def build_current_actions_job(
    messages: DataFrame, folder: str, policy: ControlPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Build a controller job that upserts each reactor's latest command into ``actions``."""
    table = UpsertTable(
        messages.sparkSession, f"{folder}/actions", _ACTION_SCHEMA, [REACTOR]
    )

    def upsert_actions(commands: DataFrame, batch_id: int) -> None:
        existing_df = table.read(before=batch_id).join(commands, REACTOR, "left_semi")
        table.upsert(control.get_current_actions(commands, existing_df), batch_id)

    return replace(
        _build_controller_job(messages, folder, policy, upsert_actions),
        result=table.read,
    )


def build_monitoring_status_job(
    messages: DataFrame, folder: str, policy: ControlPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Build a controller job that appends warm-up progress and idle readings to ``status``."""
    controller = StreamingController(messages.sparkSession, folder, policy)
    status_table = AppendTable(
        messages.sparkSession, f"{folder}/status", _STATUS_SCHEMA
    )

    def append_status(states: DataFrame, batch_id: int) -> None:
        status_table.append(control.build_status_feed(states, ARRIVAL), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            controller.take(batch, batch_id, on_states=append_status)

    def get_console_output(batch_id: int) -> list[DataFrame]:
        latest_row = max_by(struct("*"), struct(ARRIVAL, SEQ)).alias("row")
        latest_status_df = (
            status_table.read_batches([batch_id]).groupBy(REACTOR).agg(latest_row)
        )
        return [
            format_console_lines(latest_status_df.select("row.*"), format_status_line())
        ]

    readings = decode_stream_readings(messages, control.CONTROL_SENSORS)
    return StreamJob(
        readings,
        process_batch,
        folder,
        lambda: status_table.read().drop(ARRIVAL),
        news=get_console_output,
    )


def current_settings(commands: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts sparse operator commands into ``settings`` by reactor, once each."""
    table = UpsertTable(
        commands.sparkSession, f"{folder}/settings", _SETTINGS_SCHEMA, [REACTOR]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            existing_df = table.read(before=batch_id).join(
                batch.select(REACTOR).distinct(), REACTOR
            )
            table.upsert(settings.current_settings(batch, existing_df), batch_id)

    return StreamJob(commands, process_batch, folder, table.read)


def build_scram_confirmations_job(
    commands: DataFrame,
    readings: DataFrame,
    folder: str,
    within_s: float = 10.0,
    rods_in_pct: float = 1.0,
) -> StreamJob:
    """Build a job that tracks whether each manual shutdown inserted the rods within ``within_s``.

    A command is recorded immediately and stays unconfirmed until a matching reading arrives. Either
    stream may be arbitrarily late, without needing a state store: readings with the rods inserted
    are persisted in ``drops``, both tables are partitioned by day, and each micro-batch reads only
    the partitions it affects.
    """
    spark = commands.sparkSession
    day = to_unix_day(TIME)
    scrams = settings.manual_scrams(commands).withColumnRenamed("commanded_at", TIME)
    rods_in_df = filter_timeline_readings(readings).where(
        comparable(RODS) <= rods_in_pct
    )
    events = scrams.unionByName(
        rods_in_df.select(SEQ, REACTOR, TIME), allowMissingColumns=True
    )
    rods_in_table = UpsertTable(
        spark, f"{folder}/drops", _READING_SCHEMA, [SEQ, TIME], day=day
    )
    table = UpsertTable(
        spark, f"{folder}/confirmations", _CONFIRMATION_SCHEMA, [COMMAND_ID], day=day
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rods_in_table.upsert(batch.where(all_not_null(SEQ)), batch_id)
            margin_s = within_s + 1
            days = collect_distinct_days(
                batch, *(to_unix_day(col(TIME) + s) for s in (-margin_s, 0, margin_s))
            )
            time_range = batch.agg(
                F.min(TIME) - margin_s, F.max(TIME) + margin_s
            ).first()
            read_filters = {"where": col(TIME).between(*time_range), "days": days}
            existing_df = table.read(before=batch_id, **read_filters)
            candidates = existing_df.unionByName(
                batch.where(all_not_null(COMMAND_ID)).drop(SEQ), True
            )
            matches = _find_confirmations(
                candidates, rods_in_table.read(**read_filters), within_s
            )
            table.replace(
                existing_df,
                _get_earliest_confirmations(candidates.unionByName(matches, True)),
                batch_id,
            )

    return StreamJob(events, process_batch, folder, table.read)


class StreamingController:
    """A safety controller that stores its output and state tables under ``folder``.

    Each micro-batch runs through the same operators as a replay, with each reactor's latest
    readings prepended. ``recent`` retains enough readings for the warm-up and the slope window.
    Each stored reading triggers the state it originally produced, so no other state is needed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: ControlPolicy = DEFAULT_POLICY
    ) -> None:
        self._policy = policy
        self.log = AppendTable(spark, f"{folder}/commands", _COMMAND_SCHEMA)
        self._recent = UpsertTable(spark, f"{folder}/recent", _STATE_SCHEMA, [SEQ])

    def take(
        self,
        batch: DataFrame | Series,
        batch_id: int,
        on_states: BatchHandler | None = None,
    ) -> DataFrame:
        """Process a cached micro-batch of readings and return its commands."""
        policy = self._policy
        readings = union_with_state(batch, self._recent.read(before=batch_id))
        inputs = control.prepare_controller_inputs(
            readings, policy, IS_NEW, "known_state"
        )
        trigger = coalesce("known_state", control.trigger(policy))
        states = control.with_states(inputs, [trigger], policy)
        with cached(states.rows):
            new_states = states.where(col(IS_NEW))
            commands = self.log.append(
                control.get_state_transitions(new_states).rows, batch_id
            )
            if on_states:
                on_states(new_states.rows, batch_id)
            recent_df = select_state_rows(
                states, max(policy.warmup_rows, SLOPE_WINDOW_ROWS)
            )
            self._recent.overwrite(
                recent_df.withColumn("known_state", col("state")), batch_id
            )
        return commands


def _find_confirmations(
    commands: DataFrame, rods_in_df: DataFrame, within_s: float
) -> DataFrame:
    command_times = commands.select(
        COMMAND_ID, REACTOR, col(TIME).alias("commanded_at")
    ).distinct()
    delay = (col(TIME) - col("commanded_at")).alias("delay_s")
    return (
        join_within_window(rods_in_df, command_times, "commanded_at", 0, within_s)
        .select(*command_times.columns, col(SEQ).alias("confirming_seq"), delay)
        .where(col("delay_s").between(0, within_s))
        .withColumnRenamed("commanded_at", TIME)
    )


def _get_earliest_confirmations(rows: DataFrame) -> DataFrame:
    earliest = F.min(when(all_not_null("delay_s"), struct("delay_s", "confirming_seq")))
    commands = rows.groupBy(COMMAND_ID, REACTOR, TIME).agg(earliest.alias("earliest"))
    return commands.select(
        COMMAND_ID,
        REACTOR,
        TIME,
        all_not_null("earliest").alias("confirmed"),
        "earliest.*",
    )


def _build_controller_job(
    messages: DataFrame, folder: str, policy: ControlPolicy, on_commands: BatchHandler
) -> StreamJob:
    controller = StreamingController(messages.sparkSession, folder, policy)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            on_commands(controller.take(batch, batch_id), batch_id)

    def get_console_output(batch_id: int) -> list[DataFrame]:
        return [
            format_console_lines(
                normalize_log_events(controller.log.read_batches([batch_id])),
                format_event_line(),
            )
        ]

    def read_commands() -> DataFrame:
        return controller.log.read().drop(ARRIVAL)

    readings = decode_stream_readings(messages, control.CONTROL_SENSORS)
    return StreamJob(
        readings, process_batch, folder, read_commands, news=get_console_output
    )
