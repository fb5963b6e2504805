"""DuckDB statements of what the jobs in :mod:`hotleg.plans.ingest` return."""

from hotleg.schema import METADATA_TYPES, SENSOR_GROUPS, SENSORS

IS_VALID_EPOCH = "ts_epoch >= 0 AND ts_epoch < 253402300800"
SENSOR_LIST = ", ".join(SENSORS)


def nan_to_null(column: str) -> str:
    """The column with null for NaN, which DuckDB too would order above every number.

    DuckDB may fold ``isnan`` to false from Parquet statistics, which leave NaN out.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def json_number(path: str, is_whole: bool = False) -> str:
    """The number at that path of ``body``; null if something else is there."""
    types, kind = ("", "INTEGER") if is_whole else (", 'DOUBLE'", "DOUBLE")
    is_number = f"json_type(body, '$.{path}') IN ('BIGINT', 'UBIGINT'{types})"
    return f"CASE WHEN {is_number} THEN TRY_CAST(body ->> '$.{path}' AS {kind}) END"


def with_body(table: str) -> str:
    """The table with ``body``: its payload as JSON if that is one object, else null."""
    is_object = "json_valid(payload) AND regexp_matches(payload, '^\\s*[{]')"
    return (
        f"SELECT *, (CASE WHEN {is_object} THEN payload END)::JSON AS body FROM {table}"
    )


_SENSOR_VALUES = ", ".join(
    f"{json_number(f'{group}.{name}', places == 0)} AS {name}"
    for group, sensors in SENSOR_GROUPS.items()
    for name, places in sensors.items()
)

DECODED = f"""
SELECT *,
       CASE WHEN {IS_VALID_EPOCH} THEN make_timestamp(floor(ts_epoch)::BIGINT * 1000000) END
           AS event_time
FROM (SELECT *, {json_number("metadata.timestamp")} AS ts_epoch,
             body ->> '$.metadata.reactor_id' AS reactor_id,
             body ->> '$.metadata.status' AS status, {_SENSOR_VALUES}
      FROM ({with_body("telemetry_messages")}))
"""

DECODED_MESSAGES = f"""
SELECT seq, ts_epoch, event_time, reactor_id, status, {SENSOR_LIST} FROM ({DECODED})
"""

MESSAGE_QUARANTINE = f"""
WITH checked AS (
    SELECT *, concat_ws(',',
        if(reactor_id IS NULL, 'reactor_id', NULL), if(event_time IS NULL, 'event_time', NULL),
        if(neutron_flux_pct IS NULL, 'neutron_flux_pct', NULL),
        if(pressure_mpa IS NULL, 'pressure_mpa', NULL), if(flow_pct IS NULL, 'flow_pct', NULL),
        if(temp_hot_c IS NULL, 'temp_hot_c', NULL),
        if(radiation_usvh IS NULL, 'radiation_usvh', NULL)) AS lacking
    FROM ({DECODED}))
SELECT seq,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \\t\\r\\n]*') THEN 'EMPTY'
            WHEN body IS NULL THEN 'UNREADABLE'
            WHEN lacking <> '' THEN 'INCOMPLETE' ELSE 'VALID' END AS verdict,
       if(verdict = 'INCOMPLETE', lacking, NULL) AS missing,
       coalesce(msg_key <> reactor_id, false) AS key_mismatch,
       strlen(payload) AS payload_bytes
FROM checked
"""

_GROUPS = {"metadata": METADATA_TYPES, **SENSOR_GROUPS}
_DECLARED_PATHS = (
    *_GROUPS,
    *(f"{group}.{name}" for group in _GROUPS for name in _GROUPS[group]),
)

MESSAGE_SCHEMA_DRIFT = f"""
WITH members AS (
    SELECT seq, member.key, member.type, member.value
    FROM ({with_body("telemetry_messages")}), json_each(body) member),
fields AS (
    SELECT seq, key AS path, type FROM members WHERE type <> 'OBJECT'
    UNION ALL
    SELECT seq, parent.key || '.' || child.key, child.type
    FROM (FROM members WHERE type = 'OBJECT') parent, json_each(parent.value) child)
SELECT path,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       path IN {_DECLARED_PATHS} AS declared,
       count(DISTINCT seq) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM fields GROUP BY ALL
"""

ARCHIVE_MERGE = f"""
WITH sent AS (
    SELECT reactor_id, ts_epoch, seq, status, {SENSOR_LIST}, 0 AS source FROM readings
    UNION ALL
    SELECT reactor_id, ts_epoch, seq, status, {SENSOR_LIST}, 1 FROM ({DECODED}))
SELECT reactor_id, ts_epoch, seq,
       CASE WHEN source = 0 THEN 'KEPT'
            WHEN min(source) OVER (PARTITION BY reactor_id, ts_epoch) = 0 THEN 'UPDATED'
            ELSE 'INSERTED' END AS outcome,
       status, {SENSOR_LIST}
FROM sent WHERE reactor_id IS NOT NULL AND {IS_VALID_EPOCH}
QUALIFY row_number() OVER (PARTITION BY reactor_id, ts_epoch ORDER BY source DESC, seq DESC) = 1
"""
