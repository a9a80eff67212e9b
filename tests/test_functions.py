"""Tests for person, timestamp and hash column expressions. All contact details are synthetic."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import hashing, people, times
from tests.rows import make_df

# This local time does not exist in the session time zone because it falls in a DST gap.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15)


@pytest.fixture
def assert_maps(spark):
    def assert_mapping(column_fn, input_type: str, expected: dict) -> None:
        input_df = make_df(
            spark, f"value {input_type}", [(value,) for value in expected]
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_mapping


def test_parse_location_uses_last_three_of_at_least_four_parts(assert_maps):
    null_location = (None, None, None)
    expected = {
        "1 Elm Row, Arn, North, Vell": ("Vell", "North", "Arn"),
        "1 Elm Row, Flat 2, Arn,  North, Vell ": ("Vell ", " North", "Arn"),
        ", , , ": ("", "", ""),
        "Arn, North, Vell": null_location,
        "1 Elm Row,Arn,North,Vell": null_location,
        "": null_location,
        None: null_location,
    }
    assert_maps(
        lambda address: F.struct(*people.parse_location(address).values()),
        "STRING",
        expected,
    )


def test_age_bands_are_contiguous(assert_maps):
    boundary_cases = {
        18: "18-29",
        29: "18-29",
        30: "30-44",
        44: "30-44",
        45: "45-64",
        64: "45-64",
    }
    edge_cases = {65: "65+", 999: "65+", 17: "other", -1: "other", None: "other"}
    assert_maps(people.age_band, "INT", boundary_cases | edge_cases)


def test_gender_group_ignores_only_case_and_surrounding_spaces(assert_maps):
    expected = {
        " Female ": "female",
        "MALE": "male",
        "\tmale": "other",
        "": "other",
        None: "other",
    }
    assert_maps(people.gender_group, "STRING", expected)


def test_placeholder_contact_details_normalize_to_null(assert_maps):
    expected_emails = {" A@Example.test ": "a@example.test", "n/a": None, None: None}
    assert_maps(people.comparable_email, "STRING", expected_emails)
    expected_phones = {
        "(555) 01-00": "5550100",
        "000-000-0000": None,
        "٣": None,
        "": None,
    }
    assert_maps(people.comparable_phone, "STRING", expected_phones)


def test_parse_time_accepts_only_valid_timestamps_in_message_format(assert_maps):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-03-08 24:00:00",
        "2024-03-08T10:00:00",
        "2024-03-08 10:00:00.5",
        "2024-03-08 10:00:00+01:00",
        "2024-03-08 10:00:00\n",
        "2024-3-8 10:00:00",
        "2024-03-08",
        None,
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "2024-03-10 02:30:15": DST_GAP_TIMESTAMP
    }
    assert_maps(times.parse_time, "STRING", expected)


def test_format_time_truncates_to_seconds(assert_maps):
    expected = {
        DST_GAP_TIMESTAMP.replace(microsecond=999_999): "2024-03-10 02:30:15",
        None: None,
    }
    assert_maps(times.format_time, "TIMESTAMP_NTZ", expected)


def test_floor_time_rounds_down_before_and_after_epoch(assert_maps):
    expected = {
        DST_GAP_TIMESTAMP: datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 59, 59, 1): datetime(1969, 12, 31, 23),
    }
    assert_maps(lambda ts: times.floor_time(ts, times.HOUR), "TIMESTAMP_NTZ", expected)


def test_timestamp_round_trips_through_instant(assert_maps):
    expected = {ts: ts for ts in (DST_GAP_TIMESTAMP, datetime(1, 1, 1), None)}
    assert_maps(
        lambda ts: times.from_instant(times.to_instant(ts)), "TIMESTAMP_NTZ", expected
    )


def test_seeded_hash_is_reproducible_outside_spark(assert_maps):
    expected = {
        text: int(hashlib.md5(f"42:{text or ''}".encode()).hexdigest()[:8], 16)
        for text in ("v1", "李", "", None)
    }
    assert_maps(
        lambda text: hashing.md5_to_long(hashing.with_seed_prefix("42", text)),
        "STRING",
        expected,
    )
