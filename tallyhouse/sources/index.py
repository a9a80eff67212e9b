"""Document index for dashboards, backed by a search cluster or a Parquet table."""

import json
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import TALLY_INDEX
from tallyhouse.sources.message_log import append_unseen
from tallyhouse.sources.tables import ParquetTable

_TIMEOUT_SECONDS = 60


class DocumentIndex(Protocol):
    """A document store keyed by document id."""

    def put(self, documents: DataFrame, load: str) -> None:
        """Write documents (``doc_id``, ``body``, ...) without duplicating existing ids."""


class FolderIndex:
    """A ``DocumentIndex`` backed by a Parquet table that retains all document columns."""

    def __init__(self, spark: SparkSession, folder: str, name: str = TALLY_INDEX):
        self._table = ParquetTable(spark, f"{folder}/{name}")

    def put(self, documents: DataFrame, load: str) -> None:
        """Append documents, skipping duplicates. Each needs its message's partition and offset."""
        append_unseen(self._table, documents, load)

    def read(self) -> DataFrame:
        """Read all documents."""
        return self._table.read()


def _post_request(url: str, headers: Mapping[str, str], payload: bytes) -> dict:
    request = urllib.request.Request(url, payload, dict(headers))
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)


class SearchIndex:
    """A ``DocumentIndex`` backed by the Elasticsearch or OpenSearch bulk API.

    Each task sends its partition in bulk requests. A rejected document fails the task, and
    retries are idempotent because ids are deterministic. ``post`` overrides the HTTP client.
    """

    def __init__(
        self,
        url: str,
        name: str = TALLY_INDEX,
        headers: Mapping[str, str] | None = None,
        bulk_size: int = 1000,
        post: Callable[[str, Mapping[str, str], bytes], dict] = _post_request,
    ):
        all_headers = {"Content-Type": "application/x-ndjson", **(headers or {})}
        self._send = partial(post, f"{url.rstrip('/')}/{name}/_bulk", all_headers)
        self._bulk_size = bulk_size

    def put(self, documents: DataFrame, load: str) -> None:
        """Upsert documents (``doc_id``, ``body``). Existing ids are rewritten with the same body."""
        send, bulk_size = self._send, self._bulk_size

        def send_partition(rows: Iterator[Row]) -> None:
            while entries := [row.entry for row in islice(rows, bulk_size)]:
                response = send("".join(entries).encode())
                if response["errors"]:
                    rejected = [
                        item for item in response["items"] if "error" in item["index"]
                    ]
                    raise RuntimeError(
                        f"{len(rejected)} documents of {load} refused: {rejected[0]}"
                    )

        action = F.to_json(
            F.struct(F.struct(F.col("doc_id").alias("_id")).alias("index"))
        )
        # Newlines delimit bulk entries. In valid JSON they are only whitespace, so safe to replace.
        body = F.translate("body", "\r\n", "  ")
        entry = F.concat(action, F.lit("\n"), body, F.lit("\n"))
        documents.select(entry.alias("entry")).foreachPartition(send_partition)
