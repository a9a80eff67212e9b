"""Column expressions for JSON message payloads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a variant's SQL type prefix to its JSON type. Covers all types except numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}
# Maps the possible first characters of a JSON value to the same types.
_JSON_TYPES_BY_FIRST_CHAR = {
    '"': "string",
    "tf": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = _STRING_PATTERN + r'|[{}\[\],]|[^"{}\[\],]++'
# Safe as a delimiter: valid JSON has no unescaped control characters other than whitespace.
_MEMBER_SEPARATOR = "\x01"


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def top_level_keys(value: Column) -> Column:
    """Return the top-level keys of a JSON object given as bytes."""
    return F.json_object_keys(value.cast("string"))


def is_field_missing(name: str) -> Column:
    """Check whether a field is absent from a decoded message, rather than null or mistyped.

    The payload is reparsed only for the few rows where the decoded field is null.
    """
    return F.col(name).isNull() & ~F.array_contains(
        top_level_keys(F.col("msg_value")), name
    )


def ill_typed(name: str) -> Column:
    """Check whether a decoded message has a non-null value that doesn't match the field's type."""
    raw_value = F.from_json(F.col("msg_value").cast("string"), f"{name} STRING")[name]
    return F.col(name).isNull() & raw_value.isNotNull()


def type_code(value: Column) -> Column:
    """Return a short code for a variant's type that is cheap to group by. See ``json_type``."""
    return F.substring(F.schema_of_variant(value), 1, 3)


def json_type(code: Column) -> Column:
    """Map a ``type_code`` to its JSON type name."""
    cases = (F.when(code == prefix, name) for prefix, name in _JSON_TYPES.items())
    return F.coalesce(*cases, F.lit("number"))


def to_json_bytes(*fields: Column | str, keep_nulls: bool) -> Column:
    """Serialize the fields as a UTF-8 encoded JSON object."""
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return F.to_json(F.struct(*fields), options).cast("binary")


def _strip_braces(text: Column) -> Column:
    """Strip the surrounding whitespace and outer braces from a JSON object."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    return F.substring(trimmed, 2, F.length(trimmed) - 2)


def parse_json_members(value: Column) -> Column:
    """Return ``(key, text)`` for each top-level member of a valid JSON object, with verbatim text.

    For duplicate keys, only the last occurrence is kept. Much slower than parsing with a schema.
    """

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        text = F.when((token == ",") & (acc.depth == 0), _MEMBER_SEPARATOR).otherwise(
            token
        )
        return F.struct(depth.alias("depth"), F.concat(acc.text, text).alias("text"))

    tokens = F.regexp_extract_all(
        _strip_braces(value.cast("string")), F.lit(_TOKEN_PATTERN), 0
    )
    delimited = F.aggregate(
        tokens,
        F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")),
        consume_token,
    )
    member_texts = F.split(delimited.text, _MEMBER_SEPARATOR)
    raw_members = F.arrays_zip(
        top_level_keys(value).alias("key"), member_texts.alias("text")
    )

    def keep_last_per_key(members: Column) -> Column:
        def is_last(member: Column, index: Column) -> Column:
            return (
                F.array_position(F.reverse(members.key), member.key)
                == F.size(members) - index
            )

        return F.filter(members, is_last)

    # Bind the members to a lambda argument so they are evaluated once, not on every reference.
    return F.transform(F.array(raw_members), keep_last_per_key)[0]


def json_member_types(value: Column) -> Column:
    """Return comma-separated ``key:type`` pairs for the top-level members, sorted by key."""

    def infer_type(member: Column) -> Column:
        first_char = F.regexp_extract(member.text, rf"{_STRING_PATTERN}\s*:\s*(.)", 1)
        cases = (
            F.when(first_char.isin(*chars), name)
            for chars, name in _JSON_TYPES_BY_FIRST_CHAR.items()
        )
        return F.struct(member.key, F.coalesce(*cases, F.lit("number")).alias("type"))

    sorted_members = F.sort_array(F.transform(parse_json_members(value), infer_type))
    return F.array_join(
        F.transform(sorted_members, lambda m: F.concat_ws(":", m.key, m.type)), ","
    )


def set_json_fields(
    value: Column, fields: Mapping[str, Column], only: Sequence[str] = ()
) -> Column:
    """Set ``fields``, including nulls, on a valid JSON object, keeping other members byte for byte.

    If ``only`` is given, existing members whose keys are not listed in it are dropped.
    """

    def should_keep(key: Column) -> Column:
        return ~key.isin(*fields) & (key.isin(*only) if only else F.lit(True))

    keys = top_level_keys(value)
    keep_all = F.size(F.array_distinct(F.filter(keys, should_keep))) == F.greatest(
        F.size(keys), F.lit(1)
    )
    retained_members = F.when(
        keep_all, F.array(_strip_braces(value.cast("string")))
    ).otherwise(
        F.filter(parse_json_members(value), lambda member: should_keep(member.key)).text
    )
    updates = to_json_bytes(
        *(field.alias(key) for key, field in fields.items()), keep_nulls=True
    )
    merged = F.concat_ws(",", retained_members, _strip_braces(updates.cast("string")))
    return F.concat(F.lit("{"), merged, F.lit("}")).cast("binary")
