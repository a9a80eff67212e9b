"""Erase voters' personal data from the roll and topics while preserving vote tallies."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payloads import set_json_fields
from tallyhouse.operators.footprint import broadcast_or_salted_join
from tallyhouse.operators.messages import decode_votes
from tallyhouse.operators.tallies import compute_combined_tallies
from tallyhouse.schemas import (
    GENDER_GROUP,
    MESSAGE,
    POSITION_COLUMNS,
    VOTE_EVENT,
    VOTER,
)
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.tables import Table

PERSONAL = ("voter_name", "voter_age", "email", "phone", "address")


class TallyChangedError(RuntimeError):
    """Raised when the rewritten votes topic produces different tallies from the original."""


class VoterEraser:
    """Erases personal data for voters whose ``voter_id`` is in ``ids``. Erasure is idempotent."""

    def __init__(self, ids: DataFrame):
        self._ids = materialize(ids.select("voter_id").dropna().distinct())

    def from_roll(self, voters: DataFrame) -> DataFrame:
        """Null out the ``PERSONAL`` fields of matching voters and add an ``erased`` flag."""
        flagged_df = self._marked(
            voters.select(*VOTER.names), "voter_id", "erased", ["voter_id"]
        )
        not_erased = ~F.col("erased")
        return flagged_df.withColumns(
            {name: F.when(not_erased, F.col(name)) for name in PERSONAL}
        )

    def from_topic(self, messages: DataFrame) -> DataFrame:
        """Redact messages whose key or ``voter_id`` matches an id, and add an ``erased`` flag.

        ``PERSONAL`` fields are set to null. JSON keys outside the vote event schema and unreadable
        payloads are dropped, as they could contain personal data. All other bytes are preserved.
        """
        df = decode_votes(messages.select(*MESSAGE.names), "voter_id")
        df = self._marked(df, "msg_key", "by_key", POSITION_COLUMNS)
        df = self._marked(df, "voter_id", "by_value", POSITION_COLUMNS)
        is_erased = F.col("by_key") | F.col("by_value")
        payload = F.col("msg_value")
        redacted = set_json_fields(
            payload, dict.fromkeys(PERSONAL, F.lit(None)), only=VOTE_EVENT.names
        )
        new_payload = F.when(~is_erased, payload).when(F.col("readable"), redacted)
        df = df.withColumns({"msg_value": new_payload, "erased": is_erased})
        return df.select(*MESSAGE.names, "erased")

    def rewrite(
        self,
        voters: DataFrame,
        voter_messages: DataFrame,
        vote_messages: DataFrame,
        targets: tuple[Table, Table, Table],
    ) -> None:
        """Overwrite each of the three ``targets`` atomically, then verify the vote tallies.

        Raises ``TallyChangedError`` if a tally differs. The storage owner is responsible for
        deleting the source data and older versions of the targets.
        """
        topic_dfs = map(self.from_topic, (voter_messages, vote_messages))
        writes = zip(targets, (self.from_roll(voters), *topic_dfs), strict=True)
        run_concurrently(
            voters.sparkSession, *(partial(table.replace, df) for table, df in writes)
        )

        before_df, after_df = (
            compute_combined_tallies(decode_votes(messages, *GENDER_GROUP, "vote"))
            for messages in (vote_messages, targets[2].read())
        )
        unmatched_df = (
            before_df.union(after_df)
            .groupBy(*before_df.columns)
            .count()
            .filter("count != 2")
        )
        if not unmatched_df.isEmpty():
            raise TallyChangedError("the rewritten votes topic gives other tallies")

    def _marked(
        self, df: DataFrame, key: str, flag_col: str, spread: Sequence[str]
    ) -> DataFrame:
        ids_df = self._ids.toDF(key).withColumn(flag_col, F.lit(True))
        return broadcast_or_salted_join(df, ids_df, key, spread, "left").fillna(
            {flag_col: False}
        )
