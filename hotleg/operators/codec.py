"""Batch and streaming conversions between plant states, telemetry messages and flat readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from hotleg.functions.columns import arrival_order_columns, first_match, is_true
from hotleg.functions.numbers import finite_or_null
from hotleg.functions.text import join_matching_names
from hotleg.functions.times import event_time
from hotleg.operators.payloads import parse_payloads
from hotleg.schema import (
    FLOW,
    FLUX,
    METADATA_TYPES,
    PRESSURE,
    RADIATION,
    REACTOR,
    SENSOR_GROUPS,
    SENSOR_DECIMALS,
    SENSOR_TYPES,
    SENSORS,
    SEQ,
    TEMPERATURE,
    TIME,
)

# Fields a message needs to be usable by every consumer. Missing fields are reported in this order.
REQUIRED_VALUES = (REACTOR, "event_time", FLUX, PRESSURE, FLOW, TEMPERATURE, RADIATION)


def quantize(
    states: DataFrame, decimals: Mapping[str, int] = SENSOR_DECIMALS
) -> DataFrame:
    """Round sensor values for serialisation.

    Sensors with no decimals are truncated toward zero to a 32-bit integer. Values that JSON cannot
    represent, such as NaN, become null.
    """
    return states.withColumns(
        {
            name: (
                F.round(finite_or_null(name), scale)
                if scale
                else finite_or_null(name).try_cast("int")
            )
            for name, scale in decimals.items()
        }
    )


def encode_telemetry(states: DataFrame, order: str = SEQ) -> DataFrame:
    """Encode plant states as ``(seq, msg_key, payload)`` messages, keyed by reactor."""
    metadata = struct(
        finite_or_null(TIME).alias("timestamp"),
        lit("full_state").alias("sensor_group"),
        REACTOR,
        lit("OPERATIONAL").alias("status"),
    )
    groups = [struct(*sensors).alias(group) for group, sensors in SENSOR_GROUPS.items()]
    payload = to_json(
        struct(metadata.alias("metadata"), *groups), {"ignoreNullFields": "false"}
    )
    return quantize(states).select(
        col(order).alias(SEQ), col(REACTOR).alias("msg_key"), payload.alias("payload")
    )


def decode_telemetry(
    messages: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Parse each payload into flat columns, and add ``well_formed`` and ``event_time``.

    No messages are dropped. Passing a subset of ``sensors`` lets the parser skip the others.
    """
    schema = {"metadata": METADATA_TYPES}
    for group, group_sensors in SENSOR_GROUPS.items():
        if fields := {
            name: SENSOR_TYPES[name] for name in group_sensors if name in sensors
        }:
            schema[group] = fields
    decoded = parse_payloads(messages, schema).withColumnRenamed("timestamp", TIME)
    return decoded.withColumn("event_time", event_time(TIME))


def flatten_telemetry(
    messages: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Return one flat reading per message, in the schema that the other operators expect."""
    decoded = decode_telemetry(messages, sensors)
    return decoded.select(SEQ, TIME, "event_time", REACTOR, "status", *sensors)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add a ``verdict``: EMPTY, UNREADABLE, INCOMPLETE or VALID.

    ``missing`` lists the required fields that an incomplete message lacks, and ``key_mismatch``
    flags messages whose key differs from their reactor ID.
    """
    is_malformed = ~col("well_formed")
    missing = col("missing")
    is_blank = col("payload").isNull() | (btrim("payload", lit(" \t\r\n")) == "")
    checks = [
        (is_blank, "EMPTY"),
        (is_malformed, "UNREADABLE"),
        (missing != "", "INCOMPLETE"),
    ]
    return (
        decode_telemetry(messages)
        .withColumn(
            "missing",
            join_matching_names((name, isnull(name)) for name in REQUIRED_VALUES),
        )
        .withColumn("verdict", first_match(checks, "VALID"))
        .withColumns(
            {
                "missing": when(col("verdict") == "INCOMPLETE", missing),
                "key_mismatch": is_true(col("msg_key") != col(REACTOR)),
                "payload_bytes": octet_length("payload").cast("bigint"),
            }
        )
    )


def is_valid() -> Column:
    """Return whether a message passed :func:`validate_messages` and is usable by every consumer."""
    return col("verdict") == "VALID"


def split_invalid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate messages and split them into ``(valid, rejected)``."""
    validated = validate_messages(messages)
    return validated.where(is_valid()), validated.where(~is_valid())


def encode_commands(commands: DataFrame) -> DataFrame:
    """Encode safety commands as messages for the plant to consume, keyed by reactor."""
    payload = to_json(struct(col("action").alias("safety_system")))
    key = col(REACTOR).alias("msg_key")
    return commands.select(
        *arrival_order_columns(commands), key, payload.alias("payload")
    )
