"""A small fleet whose tables are far dirtier than real ones. Every row is made up for the tests."""

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

from hotleg.plant import FAULTS
from hotleg.schema import SCORED_SENSORS, SENSOR_GROUPS, SENSOR_DECIMALS
from tests.support import NOMINAL, write_tables

# Five minutes before the midnight that starts a holdout day.
FIRST_EPOCH = 19_724 * 86_400 - 300.0
NAN, INF = math.nan, math.inf

_RUN_LENGTHS = {
    "HOT": 900,
    "A-1": 400,
    "A-2": 300,
    "a-1": 150,
    " A‑1 ": 100,
    "": 60,
    None: 80,
    "TINY": 3,
}
# Sensor drift per second for each type of simulated phase.
_DRIFTS = (
    {},
    {"pressure_mpa": -0.07, "radiation_usvh": 0.012},
    {"pressure_mpa": -0.025, "radiation_usvh": 0.001, "neutron_flux_pct": -1.5},
    {"pressure_mpa": 0.09, "temp_hot_c": 0.6},
    {"pressure_mpa": 0.02, "temp_hot_c": 0.2, "neutron_flux_pct": 1.2},
    {
        "flow_pct": -3.0,
        "temp_hot_c": 1.5,
        "power_mwe": -25.0,
        "control_rods_out_pct": -6.0,
    },
    {"temp_hot_c": -0.3, "pressure_mpa": -0.01},
)
_BOUNDARY_VALUES = {
    "pressure_mpa": (
        13.0,
        14.5,
        14.8,
        15.02,
        15.075,
        15.12,
        15.5,
        17.0,
        -0.001,
        15.0704995,
    ),
    "temp_hot_c": (320.0, 340.0, 305.9, 305.45, 1e6),
    "neutron_flux_pct": (20.0, 85.0, 95.0),
    "flow_pct": (40.0, 70.0),
    "radiation_usvh": (0.13, 0.2, 0.5),
    "power_mwe": (10.0, -0.0),
}
_EDGE_CASE_TIMES = (None, NAN, INF, -INF, -0.5, 0.0, 2.5, 253_402_300_800.0)
_MALFORMED_PAYLOADS = (
    None,
    "",
    " \n\t",
    "link down",
    "null",
    "17",
    "[]",
    "{}",
    '{"metadata": {"time',
)


def write_edge_case_fleet(data_dir: Path, seed: int = 0) -> None:
    """Generate all input tables and write each with its rows in random order."""
    rng = random.Random(seed)
    archived_readings = _make_readings(rng, FIRST_EPOCH)
    live_readings = _make_readings(rng, FIRST_EPOCH + 86_400)
    for reading_to_correct in rng.sample(archived_readings, 40):
        live_readings.insert(
            rng.randrange(len(live_readings)), reading_to_correct | {"flow_pct": 99.0}
        )
    tables = {
        "readings": archived_readings,
        "telemetry_messages": [
            _make_message(rng, 10 * i, row) for i, row in enumerate(live_readings)
        ],
        "plant_snapshots": [
            _make_snapshot(rng, row)
            for row in archived_readings[:300]
            if row["reactor_id"] and row["ts_epoch"]
        ],
        "score_requests": [_make_request(rng, row) for row in archived_readings[::5]],
        "control_commands": _make_commands(rng, archived_readings),
        "fault_labels": [
            _make_label(rng, label_id, row)
            for label_id, row in enumerate(rng.sample(archived_readings, 40))
        ],
        "reactors": _make_register(),
        "risk_rules": _make_rules(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    write_tables(data_dir, **tables)


def _make_readings(rng: random.Random, start_epoch: float) -> list[dict]:
    rows = [
        row
        for reactor_id, num_rows in _RUN_LENGTHS.items()
        for row in _run(rng, reactor_id, start_epoch, num_rows)
    ]
    rows.sort(key=lambda row: row["received_at"])
    return [row | {"seq": 7 * i + rng.randrange(7) - 100} for i, row in enumerate(rows)]


def _run(
    rng: random.Random, reactor_id: str | None, now: float, num_rows: int
) -> list[dict]:
    state, rows = dict(NOMINAL), []
    while len(rows) < num_rows:
        drift, recovery_rate = rng.choice([(rng.choice(_DRIFTS), 0.0), ({}, 0.25)])
        sensors_frozen, clock_stalled, whole_seconds = (
            rng.random() < prob for prob in (0.15, 0.08, 0.5)
        )
        now += rng.choice([0, 0, 0, 4, 9, 29, 30, 100])
        for _ in range(rng.randrange(10, 60)):
            now += 0 if clock_stalled else 1
            for name, nominal in NOMINAL.items():
                noise = rng.gauss(0, 3 * 10 ** -SENSOR_DECIMALS[name])
                state[name] += (
                    0
                    if sensors_frozen
                    else drift.get(name, 0)
                    + recovery_rate * (nominal - state[name])
                    + noise
                )
            row = {
                name: round(value, SENSOR_DECIMALS[name] or None)
                for name, value in state.items()
            }
            event_time = (
                now if whole_seconds or clock_stalled else now + rng.random() / 4
            )
            row |= {
                "reactor_id": reactor_id,
                "ts_epoch": event_time,
                "status": "OPERATIONAL",
            }
            for _ in range(2 if rng.random() < 0.04 else 1):
                arrival_time = event_time + (
                    rng.choice([3, 40, 400]) if rng.random() < 0.03 else 0
                )
                edge_case_times = (
                    _EDGE_CASE_TIMES
                    if len(rows) > 0.9 * num_rows
                    else _EDGE_CASE_TIMES[:-1]
                )
                rows.append(
                    _inject_dirty_values(rng, row, edge_case_times)
                    | {"received_at": datetime.fromtimestamp(arrival_time, UTC)}
                )
    return rows[:num_rows]


def _inject_dirty_values(rng: random.Random, row: dict, edge_case_times: tuple) -> dict:
    sensor = rng.choice(SCORED_SENSORS)
    random_value = rng.random()
    if random_value < 0.05:
        return row | {sensor: rng.choice([None, NAN, INF, -INF])}
    if random_value < 0.10:
        return row | {sensor: rng.choice(_BOUNDARY_VALUES[sensor])}
    if random_value < 0.12:
        return row | {"ts_epoch": rng.choice(edge_case_times)}
    if random_value < 0.13:
        return row | dict.fromkeys(
            [*rng.choice(list(SENSOR_GROUPS.values())), "status"]
        )
    return row


def _make_message(rng: random.Random, seq: int, row: dict) -> dict:
    metadata = {
        "timestamp": row["ts_epoch"],
        "reactor_id": row["reactor_id"],
        "status": row["status"],
    }
    body = {"metadata": metadata} | {
        group: {name: row[name] for name in names}
        for group, names in SENSOR_GROUPS.items()
    }
    random_value = rng.random()
    group = rng.choice(list(SENSOR_GROUPS))
    if random_value < 0.03:
        body[group][rng.choice(list(body[group]))] = rng.choice(
            ["15.1", "NaN", True, [1], {"v": 1}, 7.5, 7]
        )
    elif random_value < 0.05:
        body[rng.choice([group, group.upper()])] = rng.choice([None, "offline", [], {}])
    payload = (
        rng.choice(_MALFORMED_PAYLOADS)
        if random_value > 0.98
        else json.dumps(body, ensure_ascii=random_value < 0.5)
    )
    key = rng.choice([None, "relay"]) if rng.random() < 0.02 else row["reactor_id"]
    return {
        "seq": seq,
        "msg_key": key,
        "payload": payload,
        "appended_at": row["received_at"],
    }


def _make_snapshot(rng: random.Random, row: dict) -> dict:
    unrounded = {
        name: row[name] + rng.random() / 7 for name in NOMINAL if row[name] is not None
    }
    boron_override = (
        {"boron_ppm": rng.choice([-3.9, 2**31 - 0.5, 2.0**31, NAN])}
        if rng.random() < 0.1
        else {}
    )
    return row | unrounded | boron_override | {"snapshot_id": row["seq"]}


def _make_request(rng: random.Random, row: dict) -> dict:
    body = {
        name: row[name]
        for name in ("reactor_id", *SCORED_SENSORS)
        if rng.random() < 0.95
    }
    if rng.random() < 0.1:
        body[rng.choice(["reactor_id", "PRESSURE_MPA", *SCORED_SENSORS])] = rng.choice(
            ["3", 3, [3], True]
        )
    payload = (
        rng.choice(_MALFORMED_PAYLOADS) if rng.random() < 0.06 else json.dumps(body)
    )
    return {
        "request_id": row["seq"],
        "received_at": row["received_at"],
        "payload": payload,
    }


def _make_commands(rng: random.Random, archived_readings: list[dict]) -> list[dict]:
    numeric_inputs = ["60", " 42.5 ", "+.5", "7.", "-5", "7.5e2"] * 3 + [
        "",
        "55,5",
        "NaN",
        "1e999",
        "1d",
        "5\n",
        "٥",
    ]
    values_by_field = {
        "rods_out": numeric_inputs,
        "boron": numeric_inputs,
        "fault": ["NONE", "leak", *FAULTS],
        "safety_system": ["NONE", "NONE", "SCRAM", "SCRAM", "scram", "STEAM_DUMP", ""],
    }
    rows = []
    for reading in rng.sample(archived_readings, 180):
        if reading["reactor_id"] is not None and reading["ts_epoch"] is not None:
            sampled_fields = {
                name: rng.choice(values)
                for name, values in values_by_field.items()
                if rng.random() < 0.45
            }
            event_time = reading["ts_epoch"] + rng.choice([0, 0, 0.5, -10, -25])
            command = {
                "command_id": reading["seq"],
                "reactor_id": reading["reactor_id"],
                "ts_epoch": event_time,
            }
            rows += [command | sampled_fields] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _make_label(rng: random.Random, label_id: int, reading: dict) -> dict:
    start_epoch = reading["ts_epoch"]
    duration = (
        INF
        if label_id == 7
        else 1e6 if label_id == 9 else rng.choice([5, 20, 20, 45, 0, -9, NAN])
    )
    return {
        "label_id": label_id,
        "reactor_id": "a-1" if label_id in (7, 9) else reading["reactor_id"],
        "start_epoch": start_epoch,
        "end_epoch": None if start_epoch is None else start_epoch + duration,
        "fault": rng.choice([*FAULTS, *FAULTS, "leak", None]),
    }


def _make_register() -> list[dict]:
    columns = (
        "reactor_id",
        "site",
        "grid_zone",
        "pressure_low_mpa",
        "pressure_high_mpa",
        "temp_high_c",
    )
    reactors = [
        ("HOT", "Nørd", "Z1", 13.5, NAN, None),
        ("A-1", "Süd", "Z1", None, 16.0, 310.0),
        ("A-2", "Süd", "Z2", -INF, None, None),
        ("", None, None, None, None, None),
        ("SILENT", "UNKNOWN", "Z2", None, None, None),
    ]
    return [dict(zip(columns, reactor)) for reactor in reactors]


def _make_rules() -> list[dict]:
    rules = [
        ("strict", "SAG", 25, [("pressure_mpa", "<=", 14.8)]),
        (
            "strict",
            "WARM",
            30,
            [("temp_hot_c", ">=", 310.0), ("temp_hot_c", "<", 340.0)],
        ),
        ("strict", "WARM", 30, [("temp_hot_c", ">", 320.0)]),
        (
            "strict",
            "STOP",
            -15,
            [("control_rods_out_pct", "<", 1.0), ("boron_ppm", ">", 0.5)],
        ),
        ("Strict", "", None, [("flow_pct", "<", INF), ("flow_pct", "<", 70.0)]),
        ("faulty", "EMPTY", 10, []),
        ("faulty", "UNWRITTEN", 10, None),
        ("faulty", "HOLE", 10, [None]),
        ("faulty", "NO_BOUND", 10, [("flow_pct", "<", None)]),
        ("faulty", "NAN_BOUND", 10, [("flow_pct", "<", NAN)]),
        ("faulty", "ODD_SIGN", 10, [("flow_pct", "!=", 1.0)]),
        ("faulty", "ODD_SENSOR", 10, [("FLOW_PCT", ">", 1.0)]),
        ("faulty", "NOT_A_SENSOR", 10, [("true OR seq", ">", 1.0)]),
    ]
    return [
        {
            "rule_no": 10 * i,
            "rule_set": rule_set,
            "rule_id": rule_id,
            "points": points,
            "conditions": conditions,
        }
        for i, (rule_set, rule_id, points, conditions) in enumerate(rules)
    ]
