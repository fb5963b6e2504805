"""Parse JSON payloads against a declared schema, entirely in the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline_outer,
    isnotnull,
    map_contains_key,
    struct,
    when,
)

from hotleg.functions import strict_json as sj
from hotleg.functions.columns import is_true, alias_columns

# Maps field names to data types. A field may be a struct, nested at most one level deep.
Layout = Mapping[str, str | Mapping[str, str]]


def parse_payloads(
    rows: DataFrame, schema: Layout, payload_col: str = "payload"
) -> DataFrame:
    """Add ``well_formed`` and one column per leaf field of the schema, named after the field.

    A payload that is not exactly one JSON object yields null for every field; unquoted NaN and
    Infinity count as numbers. A field is null if it or its parent struct is missing or has the
    wrong type; other fields are unaffected. For duplicate keys, the last value is used.

    Nearly every payload needs only one typed parse. Only those that fail it, or that it might
    misread, fall back to a second, field-by-field parse.
    """
    raw_json = col(payload_col)
    needs_fallback = col("_needs_care")
    typed_parse = col("_first_parse")
    fallback_parse = col("_second_parse")
    document_cols = {
        "_typed": when(~needs_fallback, sj.document(typed_parse)),
        "_tagged": when(
            sj.is_valid_document(fallback_parse), sj.document(fallback_parse)
        ),
    }
    struct_cols, leaf_cols = _extract_members(schema)
    well_formed = ~needs_fallback | isnotnull("_tagged")
    parsed_df = (
        rows.withColumn(
            "_first_parse", sj.parse_document(raw_json, _build_typed_schema(schema))
        )
        .withColumn(
            "_needs_care",
            ~sj.is_valid_document(typed_parse) | sj.has_ambiguous_tokens(raw_json),
        )
        .withColumn("_tagged_text", when(needs_fallback, sj.tag_strings(raw_json)))
        .withColumn(
            "_second_parse",
            sj.parse_document(col("_tagged_text"), _build_string_schema(schema)),
        )
        .withColumns(document_cols)
        .withColumns(struct_cols)
        .withColumn(
            "_values",
            array(struct(well_formed.alias("well_formed"), *alias_columns(leaf_cols))),
        )
    )
    # The generator blocks predicate pushdown, which would duplicate the parse in later filters.
    return parsed_df.select(*rows.columns, inline_outer("_values"))


def has_member(payload: Column, name: str) -> Column:
    """Check whether a well-formed payload has this top-level key, even if its value is null."""
    return is_true(map_contains_key(from_json(payload, "map<string, string>"), name))


def _extract_members(schema: Layout) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the struct columns of both parses and the leaf columns coalesced across them."""

    def extract_field(parent_suffix: str, name: str, data_type: str) -> Column:
        tagged_value = col(f"_tagged{parent_suffix}")[sj.TAG + name]
        return coalesce(
            col(f"_typed{parent_suffix}")[name], sj.cast_member(tagged_value, data_type)
        )

    struct_cols, leaf_cols = {}, {}
    for name, data_type in schema.items():
        if isinstance(data_type, str):
            leaf_cols[name] = extract_field("", name, data_type)
            continue
        struct_cols[f"_typed_{name}"] = col("_typed")[name]
        struct_cols[f"_tagged_{name}"] = sj.parse_member(
            col("_tagged")[sj.TAG + name], _build_string_schema(data_type)
        )
        leaf_cols |= {
            field: extract_field(f"_{name}", field, data_type[field])
            for field in data_type
        }
    return struct_cols, leaf_cols


def _build_typed_schema(schema: Layout) -> str:
    field_types = {
        name: (
            data_type if isinstance(data_type, str) else _build_typed_schema(data_type)
        )
        for name, data_type in schema.items()
    }
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in field_types.items())
        + ">"
    )


def _build_string_schema(schema: Layout) -> str:
    return _build_typed_schema({sj.TAG + name: "string" for name in schema})
