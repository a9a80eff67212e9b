"""The single write path for new rows in the candidate table, the voter roll and the ledger."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import row_hash
from tallyhouse.operators.constraints import (
    REPEATED,
    find_key_conflicts,
    resolve_key_conflicts,
)
from tallyhouse.operators.footprint import (
    BatchKeyStats,
    broadcast_if_small,
    with_ordinal,
)
from tallyhouse.operators.keyed import (
    get_salt_bucket_count,
    add_salt,
    subtract_distinct,
)
from tallyhouse.session import cached, materialize
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import Table

ALREADY_REGISTERED = "already_registered"
ALREADY_VOTED = "already_voted"

_TIE_BREAK = "_tie_break"


@dataclass(frozen=True)
class UniqueKeyLoader:
    """Loads the first row per ``key`` into ``table`` and records each row's accept/reject verdict.

    ``journal`` is a write-ahead log: verdicts are recorded before the table is modified, and all
    other writes derive from it. An interrupted load is therefore completed with the same verdicts
    before another is processed. ``order`` defines arrival order, with ties broken by a row hash.
    A replayed row is not processed twice, even in a different load.

    ``enrich`` adds columns after the shuffles; they are persisted in the journal with the verdict.
    ``publish`` is called with the accepted rows and the load name once the rows are in the table.
    """

    table: Table
    journal: Journal
    key: str
    order: Sequence[str]
    taken_reason: str
    enrich: Callable[[DataFrame], DataFrame] | None = None
    publish: Callable[[DataFrame, str], None] | None = None

    def admit(self, df: DataFrame, load_name: str) -> None:
        """Deduplicate, store and publish ``df``, which must have a validation ``reason`` column."""
        self.resume()
        if self.journal.has_load(load_name):
            return
        with cached(with_ordinal(df, self.order[0])) as batch:
            verdicts = self._verdicts(batch)
            self.journal.record(
                self.enrich(verdicts) if self.enrich else verdicts, load_name
            )
        self._carry_out(load_name)

    def resume(self) -> None:
        """Complete any loads that an earlier run journaled but did not store or publish."""
        self.table.create()
        for load_name in self.journal.unfinished():
            self._carry_out(load_name)

    def _carry_out(self, load_name: str) -> None:
        accepted = self.journal.accepted(load_name)
        self.table.append(accepted, load_name)
        if self.publish:
            self.publish(accepted, load_name)
        self.journal.finish(load_name)

    def _verdicts(self, batch: DataFrame) -> DataFrame:
        key, order = self.key, [*self.order, _TIE_BREAK]
        key_stats = BatchKeyStats(batch, key)
        # A small batch's key conflicts can always be broadcast, so its keys need no salting.
        is_large = not key_stats.few_keys
        num_buckets = get_salt_bucket_count(batch)

        def add_tie_break_and_salt(df: DataFrame) -> DataFrame:
            return add_salt(
                df.withColumn(_TIE_BREAK, row_hash(df.columns)),
                order,
                is_large,
                num_buckets,
            )

        # Replayed rows are safe to include in conflict detection: a duplicate never changes the
        # winner, and the key of a previously processed row is already in the table.
        existing = key_stats.sharing_keys(self.table.read())
        conflicts = find_key_conflicts(
            add_tie_break_and_salt(batch), key, order, existing, self.taken_reason
        )
        conflicts = (
            broadcast_if_small(materialize(conflicts))
            if is_large
            else F.broadcast(conflicts)
        )
        unprocessed = add_tie_break_and_salt(self._unjudged(batch, key_stats))
        verdicts = resolve_key_conflicts(unprocessed, conflicts, key, order).drop(
            _TIE_BREAK
        )
        return verdicts.withColumn("winner", F.col("winner").dropFields(_TIE_BREAK))

    def _unjudged(self, batch: DataFrame, key_stats: BatchKeyStats) -> DataFrame:
        if self.journal.is_empty():
            return batch.distinct()
        input_reason = F.when(
            ~F.col("reason").isin(REPEATED, self.taken_reason), F.col("reason")
        )
        processed = key_stats.sharing_ordinals(self.journal.verdicts())
        return subtract_distinct(batch, processed.withColumn("reason", input_reason))
