"""Helpers for parsing JSON more strictly than ``from_json`` does by itself.

``from_json`` ignores content after the first value, parses the string ``"NaN"`` as a number and
does not distinguish ``15`` from ``"15"`` in string fields. Two helpers address this:

* :func:`parse_document` wraps the text in an envelope whose closing sentinel is parsed only if the
  text is exactly one value.
* :func:`tag_strings` prefixes every string, including keys, with a tag, so a member's JSON type can
  still be determined after it is parsed as a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substr,
    when,
)

from hotleg.functions.columns import any_of, first_match, is_true

TAG = "~"

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_flaw"}
_STRING_BODY = r'((?:[^"\\]++|\\.)*+)'


def parse_document(text: Column, schema: str) -> Column:
    """Parse one JSON object. Pass the result to :func:`is_valid_document` and :func:`document`."""
    envelope = concat(lit('{"_document":['), text, lit(',null],"_closed":true}'))
    return from_json(
        envelope, f"_document array<{schema}>, _closed boolean, _flaw string", _OPTIONS
    )


def document(parsed: Column) -> Column:
    """Extract the object from the result of :func:`parse_document`."""
    return get(parsed["_document"], 0)


def is_valid_document(parsed: Column) -> Column:
    """Check that the input was exactly one object whose values all match the schema."""
    is_single_value = parsed["_closed"] & (size(parsed["_document"]) == 2)
    return is_true(
        is_single_value & parsed["_flaw"].isNull() & document(parsed).isNotNull()
    )


def parse_member(member: Column, schema: str) -> Column:
    """Parse a member of a tagged document; return null if it is not an object."""
    return from_json(when(member.startswith("{"), member), schema, _OPTIONS)


def has_ambiguous_tokens(text: Column) -> Column:
    """Check whether the text may contain a string Spark could read as a number, or vice versa.

    Also detects the ``_closed`` key, which could spoof the envelope's sentinel in untagged text.
    """
    return any_of(
        text.contains(token) for token in ("NaN", "Inf", "INF", "\\u00", "_closed")
    )


def tag_strings(text: Column) -> Column:
    """Tag every string in the text; return null if it contains a nonstandard infinity literal."""
    has_inf_token = text.contains("INF") | text.contains("+Inf")
    has_invalid_inf = has_inf_token & regexp_replace(
        text, f'"{_STRING_BODY}"?', ""
    ).rlike(r"INF|\+Inf")
    return when(
        ~has_invalid_inf, regexp_replace(text, f'"{_STRING_BODY}("?)', f'"{TAG}$1$2')
    )


def untag(tagged: Column) -> Column:
    """Strip the tag from a key or string value."""
    return substr(tagged, lit(len(TAG) + 1))


def json_type(member: Column) -> Column:
    """Return the JSON type of a member of a tagged document."""
    cases = [
        (member.isNull(), "null"),
        (member.startswith(TAG), "string"),
        (member.startswith("{"), "object"),
        (member.startswith("["), "array"),
        (member.isin("true", "false"), "boolean"),
    ]
    return first_match(cases, "number")


def cast_member(member: Column, data_type: str) -> Column:
    """Cast a tagged document's member to ``double``, ``int`` or ``string``; null on type mismatch.

    Any value can be cast to ``string``: non-string values are returned as their JSON text.
    """
    if data_type == "string":
        json_text = regexp_replace(member, f'"{TAG}{_STRING_BODY}"', '"$1"')
        return when(member.startswith(TAG), untag(member)).otherwise(
            btrim(json_text, lit('"'))
        )
    # Spark quotes a bare NaN or Infinity when it is parsed as a string.
    return btrim(member, lit('"')).try_cast(data_type)


def mask_values(text: Column) -> Column:
    """Mask simple numeric and string member values, preserving keys, types and syntax errors."""
    string_pattern = r'(?<open>")[^"\\\x00-\x1f]*+"'
    number_pattern = (
        r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[\s,}])"
    )
    return regexp_replace(
        text,
        rf'":(?<=\w":) *+(?:{string_pattern}|{number_pattern})',
        '":${open}0${open}',
    )


def deduplicate_members(members: Column) -> Column:
    """Return a parsed map's ``(key, value)`` entries, keeping the last entry for each key."""
    entries = map_entries(members)
    keys = map_keys(members)
    deduplicated = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"]) + index
        == size(keys),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )
