"""Plant thresholds: risk rules, monitored signals and the safety controller policy.

Operators take these as arguments and default to the values below.
"""

from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that adds ``points`` to an event's risk score when its ``condition`` is true.

    The condition is either a SQL string, whose sensors are guarded against NaN, or a Column,
    which is used unchanged.
    """

    id: str
    condition: str | Column
    points: int
    description: str = ""


# Default risk rules, in reporting order.
DEFAULT_RULES = (
    Rule(
        "PRESSURE_CRITICAL_LOW",
        "pressure_mpa < 13",
        40,
        "Primary loop may be losing coolant",
    ),
    Rule(
        "PRESSURE_WARN_LOW",
        "pressure_mpa >= 13 AND pressure_mpa < 14.5",
        15,
        "Pressure sags",
    ),
    Rule(
        "PRESSURE_CRITICAL_HIGH",
        "pressure_mpa > 17",
        40,
        "Primary loop is overstressed",
    ),
    Rule(
        "PRESSURE_WARN_HIGH",
        "pressure_mpa > 15.5 AND pressure_mpa <= 17",
        10,
        "Pressure is up",
    ),
    Rule(
        "TEMP_CRITICAL_HIGH",
        "temp_hot_c > 340",
        45,
        "Core is hot enough to damage fuel",
    ),
    Rule(
        "TEMP_WARN_HIGH", "temp_hot_c > 320 AND temp_hot_c <= 340", 20, "Core runs hot"
    ),
    Rule(
        "NEUTRON_FLUX_CRITICAL", "neutron_flux_pct > 95", 30, "No power margin is left"
    ),
    Rule(
        "NEUTRON_FLUX_HIGH",
        "neutron_flux_pct > 85 AND neutron_flux_pct <= 95",
        10,
        "Flux is up",
    ),
    Rule(
        "FLOW_CRITICAL_LOW", "flow_pct < 40", 45, "Too little coolant reaches the core"
    ),
    Rule(
        "FLOW_WARN_LOW",
        "flow_pct >= 40 AND flow_pct < 70",
        20,
        "Coolant flow is reduced",
    ),
    Rule(
        "RADIATION_CRITICAL",
        "radiation_usvh > 0.5",
        35,
        "Dose rate points to a release",
    ),
    Rule(
        "RADIATION_ELEVATED",
        "radiation_usvh > 0.2 AND radiation_usvh <= 0.5",
        15,
        "Dose is up",
    ),
    Rule("POWER_ZERO", "power_mwe < 10", 30, "Generator delivers next to nothing"),
)

# Risk levels, the maximum score of each level but the last, and the levels that trigger an alert.
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
LEVEL_UPPER_BOUNDS = (20, 40, 70)
ALERT_LEVELS = ("HIGH", "CRITICAL")

# Defaults used in scoring when a sensor value or ID is missing.
NOMINAL_VALUES = {
    "neutron_flux_pct": 60.0,
    "pressure_mpa": 15.0,
    "temp_hot_c": 305.0,
    "flow_pct": 100.0,
    "radiation_usvh": 0.12,
    "power_mwe": 600.0,
}
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Signal:
    """A sensor monitored by the trend analyser. Rates are in the sensor's unit per second.

    Attributes:
        name, channel, breach: prefixes for its output columns, alert channels and breach names.
        low, high: the inclusive hard limits, or ``None`` if unbounded.
        target, margin: the setpoint and the half-width of the stable band around it.
        diverging_above, diverging_below: rates away from the target it must exceed to be diverging.
        converging_above, converging_below: rates toward the target it must exceed to be converging.
        rapid, creeping: the minimum rate of change for each warning severity.
        rapid_horizon_s, creeping_horizon_s: the time to limit below which each warning fires.
    """

    sensor: str
    name: str
    channel: str
    breach: str
    low: float | None
    high: float | None
    target: float
    margin: float
    diverging_above: float
    diverging_below: float
    converging_above: float
    converging_below: float
    rapid: float
    creeping: float
    rapid_horizon_s: float = 30.0
    creeping_horizon_s: float = 90.0


PRESSURE_SIGNAL = Signal(
    sensor="pressure_mpa",
    name="pressure",
    channel="PRESS",
    breach="PRESSURE",
    low=13.0,
    high=17.0,
    target=15.07,
    margin=0.05,
    diverging_above=0.001,
    diverging_below=0.001,
    converging_above=0.001,
    converging_below=0.1,
    rapid=0.05,
    creeping=0.01,
)
TEMPERATURE_SIGNAL = Signal(
    sensor="temp_hot_c",
    name="temp",
    channel="TEMP",
    breach="TEMP",
    low=None,
    high=320.0,
    target=305.4,
    margin=0.5,
    diverging_above=0.005,
    diverging_below=0.1,
    converging_above=0.005,
    converging_below=0.005,
    rapid=0.4,
    creeping=0.05,
)
DEFAULT_SIGNALS = (PRESSURE_SIGNAL, TEMPERATURE_SIGNAL)

# Slopes are computed between the current reading and the one this many rows earlier.
SLOPE_WINDOW_ROWS = 4


@dataclass(frozen=True)
class AlertCooldown:
    """Minimum event-time interval, in seconds, between alerts for the same reactor and channel."""

    breach_s: float = 3.0
    warning_s: float = 5.0
    recovery_s: float = 10.0

    def __post_init__(self) -> None:
        if min(self.breach_s, self.warning_s, self.recovery_s) <= 0:
            raise ValueError(f"alert spacing must be positive, got {self}")


DEFAULT_COOLDOWN = AlertCooldown()

# Safety actions, and the fault types that staff can label or simulate in a drill.
NONE = "NONE"
SCRAM = "SCRAM"
STEAM_DUMP = "STEAM_DUMP"
EMERGENCY_BORON = "EMERGENCY_BORON"
FAULTS = ("LEAK", "PUMP_FAIL", "TURBINE_TRIP", "TOTAL_BLACKOUT")


@dataclass(frozen=True)
class ControlPolicy:
    """Thresholds at which the safety controller triggers and releases each action.

    Steam is dumped only while radiation is below ``leak_radiation``, to avoid releasing
    contaminated steam. At or above that level, falling pressure is treated as a leak.
    """

    warmup_rows: int = 15
    min_slope_s: float = 2.0
    scram_flow: float = 40.0
    scram_temperature: float = 340.0
    dump_pressure: float = 15.5
    dump_slope: float = 0.06
    dump_release_pressure: float = 14.8
    leak_radiation: float = 0.13
    leak_slope: float = -0.02
    leak_pressure: float = 13.0
    boron_release_flux: float = 20.0


DEFAULT_POLICY = ControlPolicy()

# A reactor's settings before its first operator command.
INITIAL_SETTINGS = {
    "rods_out": 55.0,
    "boron": 700.0,
    "fault": NONE,
    "safety_system": NONE,
}
