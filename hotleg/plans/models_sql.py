"""DuckDB reference queries for the model input datasets in :mod:`hotleg.plans.models`."""

from hotleg.plans.incidents_sql import TIME_ORDER_WINDOW, HAS_REACTOR_AND_TIME
from hotleg.plans.trends_sql import BREACHES
from hotleg.plant import FAULTS
from hotleg.schema import SCORED_SENSORS, SENSORS

_EXAMPLE_COLUMNS = "seq, floor(ts_epoch / 86400) % 4 = 0 AS is_test"


def _all_finite_sql(*columns: str) -> str:
    return " AND ".join(f"isfinite({name})" for name in columns)


FAULT_EXAMPLES = f"""
SELECT {_EXAMPLE_COLUMNS},
       coalesce((SELECT arg_max(fault, label_id) FROM fault_labels l
                 WHERE l.reactor_id = r.reactor_id AND fault IN {FAULTS}
                   AND start_epoch <= ts_epoch AND ts_epoch < end_epoch
                   AND {_all_finite_sql("start_epoch", "end_epoch")}), 'NONE') AS actual
FROM readings r WHERE {HAS_REACTOR_AND_TIME} AND {_all_finite_sql(*SENSORS)}
"""

BREACH_EXAMPLES = f"""
SELECT {_EXAMPLE_COLUMNS},
       EXISTS (FROM readings b
               WHERE b.reactor_id = r.reactor_id AND {BREACHES} <> ''
                 AND b.ts_epoch - r.ts_epoch > 0 AND b.ts_epoch - r.ts_epoch <= 30) AS actual
FROM readings r WHERE {HAS_REACTOR_AND_TIME} AND {_all_finite_sql(*SCORED_SENSORS)} AND {BREACHES} = ''
"""

PRESSURE_EXAMPLES = f"""
SELECT {_EXAMPLE_COLUMNS}, lead(pressure_mpa, 5) OVER w AS actual
FROM readings WHERE {HAS_REACTOR_AND_TIME} AND isfinite(pressure_mpa) {TIME_ORDER_WINDOW}
QUALIFY lead(ts_epoch, 5) OVER w - ts_epoch BETWEEN 4 AND 6
"""

COMPLETE_READINGS = f"""
SELECT *, EXISTS (FROM fault_labels l
                  WHERE l.reactor_id = r.reactor_id AND NOT isnan(end_epoch)
                    AND start_epoch <= ts_epoch AND ts_epoch < end_epoch) AS in_fault
FROM readings r WHERE {_all_finite_sql(*SCORED_SENSORS)}
"""
