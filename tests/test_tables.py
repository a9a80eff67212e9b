"""Tests that loads into folder and database tables are idempotent and atomic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.exports import LocationExport
from tallyhouse.jobs.snapshot import (
    CopyMismatchError,
    compute_control_totals,
    copy_store,
)
from tallyhouse.schemas import LEDGER, VOTE, VOTER
from tallyhouse.sources.recording import Recording
from tallyhouse.sources.store import TABLE_SPECS, Store
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import fail_first_attempt
from tests.rows import make_df, write_recording

FIRST_BATCH = [("c1", "0a", datetime(2024, 3, 10, 2, 30), 1), (None, None, None, None)]
SECOND_BATCH = [
    ("c2", "ff", None, -1),
    ("c2", "8000", None, 1),
    ("", "Ö'", None, 2),
    ("c1", None, None, 1),
]


@pytest.fixture(params=["folder", "database"])
def ledger(request, spark, out, database_url):
    location = database_url if request.param == "database" else out.path("store")
    store = Store.open(spark, location)
    store.create()
    return store.votes


def test_new_table_is_empty_with_declared_schema(ledger):
    ledger.create()
    assert ledger.read().schema.simpleString() == VOTE.simpleString()
    assert ledger.read().isEmpty()


def test_append_is_idempotent_per_load_id(spark, ledger):
    assert ledger.append(make_df(spark, VOTE, FIRST_BATCH), "first")
    assert ledger.append(make_df(spark, VOTE, SECOND_BATCH), "second")
    assert not ledger.append(make_df(spark, VOTE, FIRST_BATCH), "first")
    assert_same_rows(ledger.read().collect(), FIRST_BATCH + SECOND_BATCH)


def test_replace_supports_self_overwrite_and_preserves_load_history(spark, ledger):
    ledger.append(make_df(spark, VOTE, SECOND_BATCH), "second")
    assert ledger.replace(ledger.read().filter("vote > 1"), "pruned")
    assert not ledger.replace(make_df(spark, VOTE, FIRST_BATCH), "pruned")
    assert not ledger.append(make_df(spark, VOTE, SECOND_BATCH), "second")
    assert collect_sorted_rows(ledger.read()) == [SECOND_BATCH[2]]


def test_failed_load_commits_nothing_and_can_be_retried(spark, ledger):
    votes_df = make_df(spark, VOTE, SECOND_BATCH).repartition(4)
    fail_on_negative_vote = F.when(
        F.col("vote") < 0, F.raise_error("broken on purpose")
    ).otherwise(1)
    with pytest.raises(Exception, match="broken on purpose"):
        ledger.append(votes_df.withColumn("vote", fail_on_negative_vote), "second")
    assert ledger.read().isEmpty() and not ledger.has_load("second")
    ledger.append(fail_first_attempt(votes_df), "second")
    assert_same_rows(ledger.read().collect(), SECOND_BATCH)


def test_missing_vote_column_defaults_to_zero_and_null_is_preserved(spark, ledger):
    ledger.append(make_df(spark, "voter_id STRING", [("omitted",)]), "omitted")
    ledger.append(make_df(spark, "voter_id STRING, vote INT", [("null", None)]), "null")
    assert dict(ledger.read().select("voter_id", "vote").collect()) == {
        "omitted": 0,
        "null": None,
    }


def test_append_rejects_unsafe_load_ids(spark, ledger):
    for load_id in ("../other", "a'b", "*", ""):
        with pytest.raises(ValueError, match="a load is named"):
            ledger.append(make_df(spark, VOTE, FIRST_BATCH), load_id)


@pytest.mark.parametrize(
    ("row", "error"),
    [(FIRST_BATCH[0], "duplicate key"), (("c" * 256, "v"), "too long")],
)
def test_database_table_enforces_unique_and_length_constraints(
    spark, database_url, row, error
):
    votes = Store.open(spark, database_url).votes
    votes.append(make_df(spark, VOTE, FIRST_BATCH), "first")
    with pytest.raises(Exception, match=error):
        votes.append(make_df(spark, VOTE, [*SECOND_BATCH, row]), "faulty")
    assert_same_rows(votes.read().collect(), FIRST_BATCH)


def test_folder_table_rejects_schema_mismatch(out):
    out.table("table", VOTE).create()
    with pytest.raises(ValueError, match="other columns"):
        out.table("table", VOTER).create()


def test_base_data_is_read_in_place_and_never_modified(spark, out, tmp_path):
    recording = Recording(spark, write_recording(tmp_path / "data", votes=FIRST_BATCH))
    votes = out.store_table(LEDGER, base=recording.path("votes"))
    votes.append(make_df(spark, VOTE, SECOND_BATCH), "second")
    votes.compact()
    assert_same_rows(votes.read().collect(), FIRST_BATCH + SECOND_BATCH)
    assert_same_rows(recording.read("votes").collect(), FIRST_BATCH)


def test_store_round_trips_through_database(spark, recordings, out, database_url):
    recording = Recording(spark, recordings / "sf0.01")
    source = Store(
        *(out.store_table(spec, recording.path(spec.name)) for spec in TABLE_SPECS)
    )
    database = Store.open(spark, database_url)
    target = Store.open(spark, out.path("target"))
    copy_store(spark, source, database)
    copy_store(spark, database, target)
    for spec in TABLE_SPECS:
        assert collect_sorted_rows(target.table(spec).read()) == collect_sorted_rows(
            source.table(spec).read()
        )
    assert collect_sorted_rows(compute_control_totals(database)) == collect_sorted_rows(
        compute_control_totals(source)
    )


@pytest.mark.parametrize(
    "spoil", [lambda df: df.dropna(how="all"), lambda df: df.fillna({"vote": 0})]
)
def test_copy_fails_if_rows_are_lost_or_modified(spark, store, out, monkeypatch, spoil):
    store.votes.append(make_df(spark, VOTE, FIRST_BATCH), "first")
    target = Store.open(spark, out.path("target"))
    original_replace = target.votes.replace
    monkeypatch.setattr(target.votes, "replace", lambda df: original_replace(spoil(df)))
    with pytest.raises(CopyMismatchError, match="votes"):
        copy_store(spark, store, target)


def test_location_export_supports_single_partition_reads(spark, out):
    countries = ["Vell", "vell", "", None, "../Ö*", "x" * 300]
    export = LocationExport(spark, out.path("export"), ["country"])
    export.replace(make_df(spark, "number INT, country STRING", enumerate(countries)))
    for number, country in enumerate(countries):
        assert collect_sorted_rows(export.read(country=country)) == [(number, country)]
    assert len({path.rpartition("/")[0] for path in export.read().inputFiles()}) == len(
        countries
    )


def test_database_read_partitions_are_balanced_regardless_of_id_format(
    spark, database_url
):
    voter_ids = [f"V{i}'s" for i in range(400)] + [None] * 90
    votes = Store.open(spark, database_url, connections=4).votes
    votes.append(
        make_df(spark, VOTE, [("c", voter_id) for voter_id in voter_ids]), "all"
    )
    partition_sizes = collect_sorted_rows(
        votes.read().groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sorted(partition_sizes) == [(90,), *[(100,)] * 4]
