"""Schemas for telemetry messages and the input tables."""

# Sort key that takes precedence over ``seq`` when ``seq`` alone does not give the arrival order.
ARRIVAL = "arrival"
COMMAND_ID = "command_id"
REACTOR = "reactor_id"
SEQ = "seq"
TIME = "ts_epoch"

FLUX = "neutron_flux_pct"
RODS = "control_rods_out_pct"
TEMPERATURE = "temp_hot_c"
PRESSURE = "pressure_mpa"
FLOW = "flow_pct"
POWER = "power_mwe"
RADIATION = "radiation_usvh"

# Wire format: the sensors in each message group and their number of decimal places.
SENSOR_GROUPS = {
    "core": {"neutron_flux_pct": 3, "control_rods_out_pct": 2, "boron_ppm": 0},
    "primary_loop": {
        "temp_hot_c": 2,
        "temp_cold_c": 2,
        "pressure_mpa": 3,
        "flow_pct": 2,
    },
    "secondary_loop": {
        "steam_pressure_mpa": 2,
        "steam_temp_c": 2,
        "feedwater_flow_kgs": 2,
        "turbine_rpm": 2,
    },
    "output": {"power_mwe": 2, "grid_freq_hz": 3},
    "safety": {"containment_press_mpa": 4, "radiation_usvh": 4, "ambient_temp_c": 1},
}
METADATA_TYPES = {
    "timestamp": "double",
    "sensor_group": "string",
    "reactor_id": "string",
    "status": "string",
}

SENSOR_DECIMALS = {
    name: decimals
    for group in SENSOR_GROUPS.values()
    for name, decimals in group.items()
}
SENSOR_TYPES = {
    name: "double" if decimals else "int" for name, decimals in SENSOR_DECIMALS.items()
}
SENSOR_RESOLUTIONS = {
    name: 10.0**-decimals for name, decimals in SENSOR_DECIMALS.items()
}
SENSORS = tuple(SENSOR_DECIMALS)

# Sensors used by the risk rules, and the subset stored in the score history.
SCORED_SENSORS = (FLUX, PRESSURE, TEMPERATURE, FLOW, RADIATION, POWER)
HISTORY_SENSORS = (PRESSURE, TEMPERATURE, RADIATION, FLOW)

TABLE_SCHEMAS = {
    "readings": (
        "seq bigint, reactor_id string, ts_epoch double, received_at timestamp, status string, "
        + ", ".join(f"{name} {dtype}" for name, dtype in SENSOR_TYPES.items())
    ),
    "telemetry_messages": "seq bigint, msg_key string, payload string, appended_at timestamp",
    "plant_snapshots": (
        "snapshot_id bigint, reactor_id string, ts_epoch double, "
        + ", ".join(f"{name} double" for name in SENSORS)
    ),
    "score_requests": "request_id bigint, received_at timestamp, payload string",
    "control_commands": (
        "command_id bigint, reactor_id string, ts_epoch double, "
        "rods_out string, boron string, fault string, safety_system string"
    ),
    "fault_labels": (
        "label_id bigint, reactor_id string, start_epoch double, end_epoch double, "
        "fault string, remark string"
    ),
    "reactors": (
        "reactor_id string, site string, grid_zone string, "
        "pressure_low_mpa double, pressure_high_mpa double, temp_high_c double"
    ),
    "risk_rules": (
        "rule_no bigint, rule_set string, rule_id string, description string, points int, "
        "conditions array<struct<sensor: string, op: string, bound: double>>"
    ),
}
