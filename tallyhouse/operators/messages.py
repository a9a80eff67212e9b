"""Serialize typed rows to JSON topic messages, and deserialize them back."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyhouse.functions.payloads import to_json_bytes, set_json_fields, decode_utf8
from tallyhouse.functions.times import format_time, parse_time
from tallyhouse.schemas import INT, TEXT, TIME, VOTE_EVENT, VOTER, record, select_fields

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches the JVM's string representation of a double.
_REWRITTEN_NUMBER_PATTERN = r'^(-?\d+\.\d+(E-?\d+)?|"-?Infinity")$'

# Sentinel key appended to each input before parsing. Randomized so that input cannot spoof it.
_END_SENTINEL = f"end{secrets.token_hex(6)}"


def with_json_object(
    df: DataFrame, output_col: str, json_text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``json_text`` into ``output_col``, yielding null unless it is exactly one JSON object.

    A field of the wrong type becomes null without affecting other fields. ``from_json`` alone
    ignores trailing content and returns the same result for malformed JSON as for ``{}``. Parsing
    ``[json_text, sentinel]`` distinguishes these cases in the same pass: the sentinel is the
    second element only if exactly one complete object precedes it.
    """
    if isinstance(schema, StructType):
        schema = record(schema, **{_END_SENTINEL: INT})
    wrapped_json = F.concat(F.lit("["), json_text, F.lit(f',{{"{_END_SENTINEL}":1}}]'))
    elements = F.from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS)
    # The generator blocks predicate pushdown, so downstream filters don't each re-parse the JSON.
    parsed_df = df.withColumn(output_col, F.explode(F.array(elements)))
    return parsed_df.withColumn(
        output_col,
        F.when(F.get(output_col, 1)[_END_SENTINEL].isNotNull(), F.get(output_col, 0)),
    )


def _restore_number_literals(schema: StructType) -> Column:
    """Return ``_payload`` with the original numeric literals restored in its string fields.

    The parser converts numbers with a fraction or exponent to doubles. The few messages with a
    field that looks like a formatted double are re-parsed with those numbers quoted.
    """
    string_fields = [column.name for column in schema if column.dataType == TEXT]
    reparse_conditions = [
        f"{field} < ':' AND (contains({field}, '.') OR endswith({field}, '\"'))"
        f" AND {field} RLIKE r'{_REWRITTEN_NUMBER_PATTERN}'"
        for field in map("_payload.{}".format, string_fields)
    ]
    number_pattern = rf'("(?:{"|".join(string_fields)})"\s*:\s*)(-?\d+[.eE][\d.eE+-]*)'
    quoted_json = F.regexp_replace(
        F.col("msg_value").cast("string"), number_pattern, '$1"$2"'
    )
    reparsed = F.from_json(
        quoted_json, record(schema, **{_END_SENTINEL: INT}), _STRICT_JSON_OPTIONS
    )
    return F.when(
        F.expr(" OR ".join(reparse_conditions) or "false"), reparsed
    ).otherwise(F.col("_payload"))


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``readable`` flag and the fields of ``schema`` to each message, dropping no rows.

    If the value is not a single UTF-8 JSON object, ``readable`` is false and all fields are null.
    """
    timestamp_fields = {column.name for column in schema if column.dataType == TIME}
    wire_schema = record(
        **{c.name: TEXT if c.name in timestamp_fields else c.dataType for c in schema}
    )
    payload = F.col("_payload")
    fields = [
        (
            parse_time(payload[name]) if name in timestamp_fields else payload[name]
        ).alias(name)
        for name in schema.names
    ]
    parsed_df = with_json_object(
        messages, "_payload", decode_utf8(F.col("msg_value")), wire_schema
    )
    parsed_df = parsed_df.withColumn("_payload", _restore_number_literals(wire_schema))
    return parsed_df.select(
        *messages.columns, payload.isNotNull().alias("readable"), *fields
    )


def decode_votes(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode vote events. Pass only the fields you need, as Spark can't prune the JSON schema."""
    return decode(
        messages, select_fields(VOTE_EVENT, *fields) if fields else VOTE_EVENT
    )


def encode(
    df: DataFrame,
    fields: Sequence[str] = (),
    key: Column | None = None,
    origin: Sequence[str] = (),
    keep_nulls: bool = True,
) -> DataFrame:
    """Serialize each row's ``fields`` (all columns by default) as a JSON message.

    ``origin`` lists the columns that identify the source record, for the message header.
    """
    values = [
        (
            format_time(F.col(name)).alias(name)
            if df.schema[name].dataType == TIME
            else name
        )
        for name in fields or df.columns
    ]
    return _build_messages(
        df, key, to_json_bytes(*values, keep_nulls=keep_nulls), origin
    )


def _build_messages(
    df: DataFrame, key: Column | None, value: Column, origin: Sequence[str]
) -> DataFrame:
    origin_header = to_json_bytes(*origin, keep_nulls=False) if origin else None
    return df.select(
        F.lit(key).cast("string").alias("msg_key"),
        value.alias("msg_value"),
        F.lit(origin_header).cast("string").alias("msg_origin"),
    )


def decode_origin(schema: StructType) -> list[Column]:
    """Parse ``msg_origin`` back into the ``origin`` columns passed to ``encode``."""
    return [
        F.from_json("msg_origin", schema)[name].alias(name) for name in schema.names
    ]


def encode_voters(voters: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
    """Encode messages for the voters topic, keyed by ``voter_id``."""
    return encode(voters, VOTER.names, F.col("voter_id"), origin)


def encode_votes(events: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
    """Encode messages for the votes topic, keyed by ``voter_id``."""
    return encode(events, VOTE_EVENT.names, F.col("voter_id"), origin)


def encode_votes_with_payload(
    events: DataFrame, payload_col: str, origin: Sequence[str]
) -> DataFrame:
    """Like ``encode_votes``, but merge the ballot fields into the voter JSON in ``payload_col``."""
    ballot_fields = {
        name: F.col(name) for name in VOTE_EVENT.names if name not in VOTER.names
    }
    ballot_fields["voting_time"] = format_time(F.col("voting_time"))
    return _build_messages(
        events,
        F.col("voter_id"),
        set_json_fields(F.col(payload_col), ballot_fields),
        origin,
    )


def encode_totals(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Encode messages for a tally topic, omitting null fields.

    Keying by ``group_cols`` lets the broker keep each group's totals in order and compact them.
    """
    return encode(
        totals, key=to_json_bytes(*group_cols, keep_nulls=False), keep_nulls=False
    )
