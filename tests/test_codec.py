"""Check decoding against Python's JSON parser, and encoding with a round trip."""

import json
import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from hotleg.operators import codec
from hotleg.operators.schema_drift import profile_fields
from hotleg.plans.ingest import publish_telemetry
from hotleg.schema import SENSOR_GROUPS, SENSOR_DECIMALS, SENSORS
from tests.support import (
    NOMINAL,
    START_EPOCH,
    assert_same_rows,
    make_input_df,
    read_input_rows,
    collect_sorted_tuples,
)

VALID_PAYLOAD = json.dumps(
    {
        "metadata": {
            "timestamp": START_EPOCH + 0.75,
            "reactor_id": "UNIT-0",
            "status": 'say "hi" \\',
        }
    }
    | {
        group: {name: NOMINAL[name] for name in names}
        for group, names in SENSOR_GROUPS.items()
    }
)

# Synthetic payloads that are malformed, or that a lenient parser would misread.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        " {} ",
        "{bad",
        f"[{VALID_PAYLOAD}]",
        f"\ufeff{VALID_PAYLOAD}",
    ),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (
            "",
            "\r\n",
            " x",
            "}",
            ",",
            VALID_PAYLOAD,
            ",null",
            ",null]}",
            '],"a":[{}',
        )
    ),
    *(
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("}}", "},}"),
        VALID_PAYLOAD.replace("UNIT-0", "UNIT\n0"),
    ),
    *(
        VALID_PAYLOAD.replace(old, new)
        for old in ("15.07", "700")
        for new in (
            *(
                "NaN",
                "Infinity",
                "-Infinity",
                "+Infinity",
                "-INF",
                "nan",
                '"NaN"',
                '"-Infinity"',
                '"+INF"',
            ),
            *(
                '"N\\u0061N"',
                '"15"',
                '""',
                "true",
                "null",
                "[15]",
                '{"flow_pct": 1}',
                "[[1], {}]",
                "15",
            ),
            *(
                "15.0",
                "1e2",
                "1e999",
                "-2147483648",
                "2147483648",
                "1" * 30,
                "015",
                "+15",
                ".5",
                "5.",
            ),
        )
    ),
    *(
        VALID_PAYLOAD.replace('"UNIT-0"', new).replace("59.0", flux)
        for flux in ("59.0", '"mistyped"')
        for new in (
            '""',
            '"~a"',
            '"NaN"',
            '"INF"',
            '"\\"q\\""',
            '" \\u00e9‑ "',
            "17",
            "true",
            '["a",{"~b":1}]',
        )
    ),
    '{"core": {"boron_ppm": 1, "boron_ppm": 2}}',
    '{"core": {"boron_ppm": 1, "boron_ppm": "2"}}',
    '{"core": {"boron_ppm": "1", "boron_ppm": 2}}',
    '{"core": {"boron_ppm": 1}, "core": {"neutron_flux_pct": 2}}',
    '{"core": {"boron_ppm": 1}, "core": "offline"}',
    '{"core": "{\\"boron_ppm\\": 1}", "output": [{"power_mwe": 1}]}',
    '{"Safety": {"radiation_usvh": 1}, "output": {"POWER_MWE": 1}}',
    '{"c\\u006fre": {"boron_ppm": 1}, "core.boron_ppm": 2, "": {"": [":", "a\\":1,"]}, ":5,": 1}',
]


def make_corrupted_payloads(count):
    """Yield synthetic payloads, each truncated or with one character deleted or inserted."""
    rng = random.Random(7)
    for _ in range(count):
        index = rng.randrange(len(VALID_PAYLOAD))
        suffix = rng.choice(
            [
                VALID_PAYLOAD[index + 1 :],
                rng.choice('{}[]",:\\ 1-e') + VALID_PAYLOAD[index:],
                "",
            ]
        )
        yield VALID_PAYLOAD[:index] + suffix


PAYLOADS = [*EDGE_CASE_PAYLOADS, *make_corrupted_payloads(1500)]


@pytest.fixture(scope="module")
def messages(spark):
    return make_input_df(
        spark,
        "telemetry_messages",
        [{"seq": seq, "payload": payload} for seq, payload in enumerate(PAYLOADS)],
    )


def parse_json_object(payload):
    try:
        body = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return body if isinstance(body, dict) else None


def decoded(seq, payload):
    body = parse_json_object(payload)

    def get_field(group, name):
        fields = (body or {}).get(group)
        return fields.get(name) if isinstance(fields, dict) else None

    def get_number(group, name):
        value = get_field(group, name)
        if name == "boron_ppm":
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        return float(value) if type(value) in (int, float) else None

    def get_metadata_string(name):
        value = get_field("metadata", name)
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )

    row = {
        "seq": seq,
        "well_formed": body is not None,
        "ts_epoch": get_number("metadata", "timestamp"),
    }
    row |= {name: get_metadata_string(name) for name in ("reactor_id", "status")}
    return row | {
        name: get_number(group, name)
        for group, names in SENSOR_GROUPS.items()
        for name in names
    }


def test_decoding_matches_strict_parser(messages):
    expected = pa.Table.from_pylist(
        [decoded(seq, payload) for seq, payload in enumerate(PAYLOADS)]
    )
    assert_same_rows(
        codec.decode_telemetry(messages).select(*expected.column_names),
        expected,
        tolerance=0,
    )


def test_decoding_sensor_subset_matches_full_decode(messages):
    columns = ["seq", "well_formed", "reactor_id", "event_time", "pressure_mpa"]
    subset_df = codec.decode_telemetry(messages, ["pressure_mpa"])
    assert_same_rows(
        subset_df.select(*columns), codec.decode_telemetry(messages).select(*columns)
    )


def test_field_profile_matches_strict_parser(messages):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    seqs_by_field = defaultdict(set)
    for seq, payload in enumerate(PAYLOADS):
        for name, value in (parse_json_object(payload) or {}).items():
            is_group = isinstance(value, dict)
            fields = (
                {f"{name}.{key}": value[key] for key in value}
                if is_group
                else {name: value}
            )
            for path, field in fields.items():
                seqs_by_field[path, json_types.get(type(field), "number")].add(seq)
    profile = collect_sorted_tuples(
        profile_fields(messages),
        "path",
        "json_type",
        "messages",
        "first_seq",
        "last_seq",
    )
    assert profile == sorted(
        (*field, len(seqs), min(seqs), max(seqs))
        for field, seqs in seqs_by_field.items()
    )


def test_invalid_messages_are_rejected_with_verdict(spark):
    payloads = [
        VALID_PAYLOAD,
        VALID_PAYLOAD.replace("15.07", "NaN"),
        VALID_PAYLOAD.replace("15.07", '"15"'),
        "\t\n",
        "[]",
    ]
    rows = [
        {"seq": seq, "msg_key": "unit-0", "payload": payload}
        for seq, payload in enumerate(payloads)
    ]
    valid_df, rejected_df = codec.split_invalid(
        make_input_df(spark, "telemetry_messages", rows)
    )
    assert collect_sorted_tuples(valid_df, "seq", "key_mismatch") == [
        (0, True),
        (1, True),
    ]
    assert collect_sorted_tuples(rejected_df, "seq", "verdict", "missing") == [
        (2, "INCOMPLETE", "pressure_mpa"),
        (3, "EMPTY", None),
        (4, "UNREADABLE", None),
    ]


def test_published_snapshots_round_trip_with_rounding(spark, odd_dir):
    snapshots = {
        snapshot["snapshot_id"]: snapshot
        for snapshot in read_input_rows(odd_dir, "plant_snapshots")
    }
    published = publish_telemetry(spark, odd_dir).collect()
    assert sorted(row.snapshot_id for row in published) == sorted(snapshots)
    for row in published:
        snapshot, body = snapshots[row.snapshot_id], json.loads(
            row.payload, parse_constant=pytest.fail
        )
        assert list(body) == ["metadata", *SENSOR_GROUPS]
        assert row.msg_key == row.reactor_id == snapshot["reactor_id"]
        assert (row.sensor_group, row.status) == ("full_state", "OPERATIONAL")
        assert row.ts_epoch == (
            snapshot["ts_epoch"] if math.isfinite(snapshot["ts_epoch"]) else None
        )
        assert [row[name] for name in SENSORS] == [
            round_sensor_value(name, snapshot[name]) for name in SENSORS
        ]


def round_sensor_value(name, value):
    if value is None or not math.isfinite(value):
        return None
    if name == "boron_ppm":
        return int(value) if value < 2**31 else None
    return round(value, SENSOR_DECIMALS[name])


@pytest.mark.parametrize("name", ["_closed", "\\u005fclosed"])
def test_payload_cannot_escape_parser_envelope(spark, name):
    # Synthetic injection payload: a valid JSON prefix followed by invalid content.
    crafted_message = {
        "seq": 1,
        "payload": f'{VALID_PAYLOAD},null],"{name}":true}} not json',
    }
    result = codec.validate_messages(
        make_input_df(spark, "telemetry_messages", [crafted_message])
    ).first()
    assert (result.verdict, result.reactor_id, result.pressure_mpa) == (
        "UNREADABLE",
        None,
        None,
    )
