"""End-to-end election pipeline: four stages and the tables, topics and index that connect them.

responses -> registration -> voters topic -> vote intake -> votes topic
          -> live tallies -> tally topics -> indexing -> document index
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.jobs import ledger, registration
from tallyhouse.operators.enrichment import DEFAULT_SEED
from tallyhouse.operators.keyed import get_last_per_key
from tallyhouse.operators.messages import decode
from tallyhouse.reports.changelogs import get_latest_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.index import DocumentIndex, FolderIndex, SearchIndex
from tallyhouse.sources.jdbc import NUM_CONNECTIONS
from tallyhouse.sources.landing import stream_landed_lines
from tallyhouse.sources.store import TABLE_SPECS, Store
from tallyhouse.sources.tables import ParquetTable, stream_parquet
from tallyhouse.sources.topics import KafkaTopic, Topic, TopicSource
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming import intake, tallies
from tallyhouse.streaming.indexing import start_indexing
from tallyhouse.streaming.runner import Progress, await_all, start_all


@dataclass(frozen=True)
class Settings:
    """Election configuration. Unset storage locations default to paths under ``home``.

    ``store`` is a directory or a ``jdbc:`` URL. ``topic_names`` maps default topic names to
    overrides. With a trigger ``interval`` such as "5 seconds", streams run until stopped; without
    one, they process the available data and terminate. A new ``progress`` (checkpoint) directory
    makes them replay their topics from the beginning. ``file_options`` apply to every file stream.

    ``ignore_resends`` makes the tallies count each recorded vote once, even if a failed broker
    send produced duplicates. ``carry_payload`` makes intake forward a voter message's unknown keys.
    """

    home: str | None = None
    progress: str | None = None
    store: str | None = None
    store_properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    store_connections: int = NUM_CONNECTIONS
    kafka_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    file_options: Mapping[str, str] = field(default_factory=dict)
    topic_names: Mapping[str, str] = field(default_factory=dict)
    search_url: str | None = None
    search_headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    index_name: str = schemas.TALLY_INDEX
    interval: str | None = None
    separate_tallies: bool = False
    ignore_resends: bool = False
    carry_payload: bool = False
    seed: str = DEFAULT_SEED


class Election:
    """Orchestrates the stages of one election. Each can also run as a separate application.

    If provided, ``store`` and ``voters_topic`` override the ones configured in the settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        store: Store | None = None,
        voters_topic: TopicSource | None = None,
    ):
        self._spark = spark
        self._settings = settings
        self._home = Workspace(spark, settings.home)
        checkpoint_dir = settings.progress or self._home.path("progress")
        self._progress = Progress(checkpoint_dir, settings.interval)
        location = settings.store or self._home.path("store")
        self.store = store or Store.open(
            spark, location, settings.store_properties, settings.store_connections
        )
        self._voters_topic = voters_topic

    def topic(self, default_name: str) -> Topic:
        """Return one of the four topics by its default name."""
        settings = self._settings
        name = settings.topic_names.get(default_name, default_name)
        if not settings.kafka_servers:
            return self._home.topic(name, options=settings.file_options)
        receipts_dir = self._home.path("receipts")
        return KafkaTopic(
            self._spark,
            settings.kafka_servers,
            name,
            receipts_dir,
            settings.kafka_options,
        )

    def index(self) -> DocumentIndex:
        """Return the document index."""
        settings = self._settings
        if settings.search_url:
            return SearchIndex(
                settings.search_url, settings.index_name, settings.search_headers
            )
        return FolderIndex(self._spark, self._home.path("index"), settings.index_name)

    def seed_candidates(self, responses: DataFrame) -> None:
        """Create the tables and load the candidates if none exist."""
        registration.seed_candidates(
            responses, self.store, self._home.journal("candidates")
        )

    def register_voters(self, responses: DataFrame, load_name: str) -> None:
        """Load a named batch of profile responses into the voter roll and the voters topic."""
        topic = self.topic(schemas.VOTERS_TOPIC)
        journal = self._home.journal("registration")
        registration.register_voters(
            responses, self.store.voters, topic, journal, load_name
        )

    def republish_missing_votes(self, load_name: str) -> None:
        """Publish ledger votes that are missing from the votes topic. Stop intake first."""
        tables = (
            self.store.votes.read(),
            self.store.voters.read(),
            self.store.candidates.read(),
        )
        ledger.republish_missing_votes(
            *tables, self.topic(schemas.VOTES_TOPIC), load_name
        )

    def start_registration(self, landing_dir: str) -> list[StreamingQuery]:
        """Stream JSON Lines files from ``landing_dir`` into the voter roll and the voters topic."""
        query = intake.start_folder_registration(
            stream_landed_lines(
                self._spark, landing_dir, **self._settings.file_options
            ),
            self.store.voters,
            self.topic(schemas.VOTERS_TOPIC),
            self._home.journal("landing"),
            self._progress.child("registration"),
        )
        return [query]

    def start_intake(self) -> list[StreamingQuery]:
        """Start the stream from the voters topic to the ledger and the votes topic."""
        query = intake.start_vote_intake(
            self._voters_topic or self.topic(schemas.VOTERS_TOPIC),
            self.store,
            self.topic(schemas.VOTES_TOPIC),
            self._home.journal("intake"),
            self._progress.child("intake"),
            self._settings.seed,
            self._settings.carry_payload,
        )
        return [query]

    def start_ballot_intake(self, ballots: DataFrame | str) -> list[StreamingQuery]:
        """Ingest cast ballots from a stream or landing directory, instead of ``start_intake``."""
        if isinstance(ballots, str):
            options = self._settings.file_options
            ballots = stream_parquet(self._spark, ballots, schemas.BALLOT, options)
        query = intake.start_ballot_intake(
            ballots,
            self.store,
            self.topic(schemas.VOTES_TOPIC),
            self._home.journal("ballots"),
            self._progress.child("ballots"),
        )
        return [query]

    def start_tallies(self) -> list[StreamingQuery]:
        """Start aggregating the votes topic into the two tally topics."""
        votes = self.topic(schemas.VOTES_TOPIC)
        sinks = self.topic(schemas.CANDIDATE_TALLY_TOPIC), self.topic(
            schemas.GENDER_TALLY_TOPIC
        )
        # The two modes keep different state, so changing the setting triggers a full recount.
        dedup = self._settings.ignore_resends
        progress = self._progress.child("each_vote_once") if dedup else self._progress
        if not self._settings.separate_tallies:
            shared_progress = progress.child("tallies")
            return [
                tallies.start_live_tallies(
                    votes, *sinks, shared_progress, ignore_resends=dedup
                )
            ]
        start_funcs = tallies.start_candidate_tally, tallies.start_gender_tally
        return start_all(
            start(votes, sink, progress.child(sink.name), ignore_resends=dedup)
            for start, sink in zip(start_funcs, sinks, strict=True)
        )

    def start_indexing(self) -> list[StreamingQuery]:
        """Stream the candidate tally topic into the document index."""
        query = start_indexing(
            self.topic(schemas.CANDIDATE_TALLY_TOPIC),
            self.index(),
            self._home.table("rejects/indexing"),
            self._progress.child("indexing"),
        )
        return [query]

    def start_sql(self, name: str, view: str, statement: str) -> list[StreamingQuery]:
        """Run streaming SQL on the votes topic, exposed as ``view``, into ``sql_changelog(name)``.

        ``statement`` is an aggregation and may join the stored tables. It can be started at any
        time, reads the topic from the beginning, and resumes from its own checkpoint.
        """
        self._create_table_views()
        votes = self.topic(schemas.VOTES_TOPIC)
        progress = self._progress.child(f"sql/{name}")
        changelog = self.sql_changelog(name)
        return [
            tallies.start_sql_over_votes(votes, view, statement, changelog, progress)
        ]

    def sql_changelog(self, name: str) -> ParquetTable:
        """Return the table of rows updated by a streaming SQL query, each with its ``revision``."""
        return self._home.table(f"sql/{name}")

    def count_ballots(self, ballots: DataFrame | str) -> None:
        """Run ballot intake, the tallies and indexing. Later runs process only new ballots."""
        start_intake = partial(self.start_ballot_intake, ballots)
        self.stream(start_intake, self.start_tallies, self.start_indexing)

    def run(
        self, candidate_responses: DataFrame, voter_responses: DataFrame, load_name: str
    ) -> None:
        """Run all four stages. Reruns are idempotent."""
        self.store.create()
        run_concurrently(
            self._spark,
            partial(self.seed_candidates, candidate_responses),
            partial(self.register_voters, voter_responses, load_name),
        )
        self.stream(self.start_intake, self.start_tallies, self.start_indexing)

    def stream(self, *stages: Callable[[], list[StreamingQuery]]) -> None:
        """Run stages concurrently if a trigger interval is set, otherwise sequentially."""
        if self._progress.interval:
            await_all(*start_all(query for start in stages for query in start()))
        else:
            for start in stages:
                await_all(*start())

    def create_views(self) -> None:
        """Create views for tables, decoded topics, ``rejected_*`` rows and ``live_*`` results."""
        self._create_table_views()
        for name in Folder(self._spark, self._home.path("sql")).names("*"):
            self.sql_changelog(name).read().createOrReplaceTempView(f"`live_{name}`")
        for name, payload_schema in schemas.PAYLOAD_SCHEMAS.items():
            decode(self.topic(name).read(), payload_schema).createOrReplaceTempView(
                name
            )
        for name in Folder(self._spark, self._home.path("journals")).names("*"):
            self._home.journal(name).rejected().createOrReplaceTempView(
                f"rejected_{name}"
            )

    def _create_table_views(self) -> None:
        for spec in TABLE_SPECS:
            self.store.table(spec).read().createOrReplaceTempView(spec.name)

    def standings(self) -> DataFrame:
        """Return the latest published candidate totals in descending order of votes."""
        totals = get_latest_totals(self.topic(schemas.CANDIDATE_TALLY_TOPIC).read())
        return totals.drop("voter_gender").orderBy(F.desc("votes"), "candidate_id")

    def cross_check(self, documents: DataFrame) -> DataFrame:
        """Return candidate totals from the index ``documents``, the gender topic and the ledger."""
        index_totals = get_last_per_key(
            documents.select(*schemas.CANDIDATE_GROUP, *schemas.ARRIVAL_ORDER, "votes"),
            schemas.CANDIDATE_GROUP,
            schemas.ARRIVAL_ORDER,
        )
        gender_totals = (
            get_latest_totals(self.topic(schemas.GENDER_TALLY_TOPIC).read())
            .groupBy("candidate_id")
            .agg(F.sum("votes").alias("gender_votes"))
        )
        votes = self.store.votes.read()
        ledger_totals = votes.groupBy("candidate_id").agg(
            F.count("*").alias("ledger_votes")
        )
        return (
            index_totals.drop(*schemas.ARRIVAL_ORDER)
            .join(gender_totals, "candidate_id", "full")
            .join(ledger_totals, "candidate_id", "full")
        )
