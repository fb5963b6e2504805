"""Detect schema drift by profiling the field names and JSON types in incoming messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from hotleg.functions import strict_json as sj
from hotleg.schema import METADATA_TYPES, SENSOR_GROUPS, SEQ

_MEMBERS_SCHEMA = "map<string, string>"
_GROUPS = {"metadata": METADATA_TYPES, **SENSOR_GROUPS}
DECLARED_PATHS = (
    *_GROUPS,
    *(f"{group}.{name}" for group, members in _GROUPS.items() for name in members),
)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count well-formed messages by field path and JSON type, up to two levels deep.

    Messages are pre-aggregated by skeleton (the payload with its values masked), so only the few
    distinct skeletons need to be parsed.
    """
    aggregates = [
        F.sum("messages").alias("messages"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ]
    skeletons = (
        messages.withColumns(
            {"messages": lit(1), "first_seq": col(SEQ), "last_seq": col(SEQ)}
        )
        .groupBy(sj.mask_values(col("payload")).alias("skeleton"))
        .agg(*aggregates)
        .withColumn(
            "parsed",
            sj.parse_document(sj.tag_strings(col("skeleton")), _MEMBERS_SCHEMA),
        )
    )
    members = when(sj.is_valid_document(col("parsed")), sj.document(col("parsed")))
    fields = array_distinct(
        flatten(transform(sj.deduplicate_members(members), _extract_fields))
    )
    return (
        skeletons.withColumn("fields", fields)
        .select("*", inline_outer("fields"))
        .where(isnotnull("path"))
        .groupBy(
            "path", "json_type", col("path").isin(*DECLARED_PATHS).alias("declared")
        )
        .agg(*aggregates)
    )


def _extract_fields(member: Column) -> Column:
    """Return a top-level member's nested fields if it is an object, otherwise the member itself."""
    name = sj.untag(member["key"])
    value = member["value"]
    nested_fields = transform(
        sj.deduplicate_members(sj.parse_member(value, _MEMBERS_SCHEMA)),
        lambda child: _field_struct(
            concat_ws(".", name, sj.untag(child["key"])), child["value"]
        ),
    )
    return coalesce(nested_fields, array(_field_struct(name, value)))


def _field_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), sj.json_type(value).alias("json_type"))
