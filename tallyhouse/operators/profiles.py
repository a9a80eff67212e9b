"""Flatten nested profile service responses into validated voter and candidate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.checks import first_failure_reason, request_failed, too_long
from tallyhouse.functions.people import full_name, postal_address
from tallyhouse.operators.messages import with_json_object
from tallyhouse.schemas import CANDIDATES, PERSON, RESPONSE, ROLL, TableSpec

# Candidate parties, indexed by request slot (0, 1 and 2).
PARTIES = ("Republican", "Democrat", "Independent")


def get_first_person() -> Column:
    """Return the first person in a response's ``results``, ignoring any others."""
    return F.get("results", 0)


def _parse_results_individually(line: Column) -> Column:
    """Parse each result separately, since one non-object element nulls the whole typed array.

    Variant parsing distinguishes objects from strings containing JSON, but rejects duplicate keys.
    String parsing accepts duplicate keys, so it is the fallback.
    """
    variants = F.from_json(line, "results ARRAY<VARIANT>")["results"]
    strings = F.from_json(line, "results ARRAY<STRING>")["results"]
    results = F.coalesce(
        F.transform(variants, lambda result: F.to_json(result)), strings
    )
    return F.transform(
        results,
        lambda result: F.when(result.startswith("{"), F.from_json(result, PERSON)),
    )


def parse_responses(lines: DataFrame) -> DataFrame:
    """Parse raw ``line_text`` into typed response columns and a ``corrupt`` flag."""
    line = F.col("line_text")
    response = F.col("_response")
    results = F.coalesce(response["results"], _parse_results_individually(line))
    return with_json_object(lines, "_response", line, RESPONSE).select(
        *lines.columns,
        response.isNull().alias("corrupt"),
        "_response.seq",
        "_response.status_code",
        F.when(response.isNotNull(), results).alias("results"),
    )


def _get_rejection_reason(spec: TableSpec) -> Column:
    return first_failure_reason(
        bad_status=request_failed(F.col("status_code")),
        no_person=get_first_person().isNull(),
        no_id=F.col(spec.key).isNull(),
        too_long=too_long(spec),
    )


def to_voters(responses: DataFrame) -> DataFrame:
    """Flatten ``results`` into voter columns, with a rejection ``reason`` for invalid rows."""
    person = get_first_person()
    flattened_df = responses.withColumns(
        {
            "voter_id": person["login"]["uuid"],
            "voter_name": full_name(person["name"]),
            "voter_age": person["dob"]["age"],
            "voter_gender": person["gender"],
            "email": person["email"],
            "phone": person["phone"],
            "address": postal_address(person["location"]),
        }
    )
    return flattened_df.withColumn("reason", _get_rejection_reason(ROLL)).drop(
        "results"
    )


def to_candidates(responses: DataFrame, parties: Sequence[str] = PARTIES) -> DataFrame:
    """Flatten ``results`` into candidate columns, with a rejection ``reason`` for invalid rows.

    The request's ``slot`` determines the party, regardless of whether other requests failed.
    """
    person = get_first_person()
    flattened_df = responses.withColumns(
        {
            "candidate_id": person["login"]["uuid"],
            "candidate_name": full_name(person["name"]),
            "candidate_age": person["dob"]["age"],
            "candidate_gender": person["gender"],
            "party": F.get(F.lit(list(parties)), F.col("slot")),
            "image_url": person["picture"]["large"],
        }
    )
    reason = F.coalesce(
        _get_rejection_reason(CANDIDATES), F.when(F.col("party").isNull(), "bad_slot")
    )
    return flattened_df.withColumn("reason", reason).drop("results")
