"""Tables with idempotent writes, identified by load name.

A load is one batch of rows: a micro-batch, a day's messages or a bulk file. Writing an already
committed load is a no-op, so every job can be safely rerun after a failure.
Concurrent writers to the same table are not supported.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.sources.folders import Folder

_SCHEMA_FILE = "_schema.json"

# By default, file streams skip files a week older than the latest one, which can drop restored files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


class Table(Protocol):
    """Common interface for file-based and database tables."""

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been committed."""

    def load_count(self) -> int:
        """Return the number of committed loads, which increases with every change to the table."""

    def append(self, df: DataFrame, load: str) -> bool:
        """Append ``df`` atomically. Return False if the load was already committed."""

    def replace(self, df: DataFrame, load: str | None = None) -> bool:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Return False if the load was already committed.
        """


def new_load_name() -> str:
    """Generate a unique load name."""
    return uuid.uuid4().hex


def validate_load_name(load: str) -> str:
    """Return ``load`` if it is safe to use as a directory name, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]{0,199}", load, re.ASCII):
        raise ValueError(
            f"a load is named with letters, digits, '_', '.' and '-', not {load!r}"
        )
    return load


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Stream a Parquet file or directory. The file source needs a glob to read a single file."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        **{**UNLIMITED_FILE_AGE_OPTIONS, **options}
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def _get_lookup_write_options(key: str) -> dict[str, str]:
    """Return Parquet options for key lookups.

    Bloom filters skip row groups without the keys, and small pages skip most of the remaining data.
    """
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.page.row.count.limit": "500",
    }


class ParquetTable:
    """A ``Table`` backed by plain Parquet files under ``<path>/version=<n>/load=<name>/``.

    Each load is written to a hidden staging directory and committed atomically by renaming it.
    ``replace`` creates a new version and leaves older ones to the storage retention policy.
    ``base`` references existing Parquet data as the initial rows, without copying or modifying
    it. If ``schema`` is omitted, it is inferred from the first load. If ``key`` is set, each
    file is sorted and indexed by it, so point lookups scan little data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        partition_by: Sequence[str] = (),
        defaults: Mapping[str, int] | None = None,
        base: str | None = None,
        write_options: Mapping[str, str] | None = None,
        key: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition_by = list(partition_by)
        self._defaults = defaults or {}
        self._base = base
        self._write_options = {
            **(_get_lookup_write_options(key) if key else {}),
            **(write_options or {}),
        }
        self._key = key
        self._created = False

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the stored schema."""
        if self._schema is None:
            self._schema = self._stored_schema()
        if self._schema is None:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        return self._schema

    def create(self) -> None:
        """Create the table if it is absent. Fails if it exists with other columns."""
        if self._created:
            return
        if not self._folder.exists(_SCHEMA_FILE):
            staging_file = f"_{uuid.uuid4().hex}"
            self._folder.write_text(staging_file, self.schema.json())
            self._folder.make(_format_version_name(0))
            # A topic consumer may be creating the table concurrently.
            with suppress(FileExistsError):
                self._folder.rename(staging_file, _SCHEMA_FILE)
        stored_schema = self._stored_schema()
        if stored_schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self._folder.path} has other columns: {stored_schema.simpleString()}"
            )
        self._created = True

    def read(self) -> DataFrame:
        """Return the latest version, or an empty DataFrame if the table does not exist yet."""
        version = self._version()
        paths = [self._base] if self._base and version == 0 else []
        if self._folder.count(f"{_format_version_name(version)}/load=*"):
            paths.append(f"{self._folder.path}/{_format_version_name(version)}")
        if not paths:
            return conform_to_schema(
                self._spark.range(0).filter(F.lit(False)), self.schema, {}
            )
        first_df, *other_dfs = map(self._scan, paths)
        return first_df.unionByName(*other_dfs) if other_dfs else first_df

    def read_load(self, load: str) -> DataFrame:
        """Return the rows written by the named load."""
        path = self._load_path(load)
        if path is None:
            raise FileNotFoundError(f"{self._folder.path} has no load {load}")
        return self._scan(path)

    def stream(self, **options: str) -> DataFrame:
        """Stream the rows of the latest version, including later appends to that version."""
        self.create()
        version = self._version()
        reader = self._spark.readStream.schema(self.schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS | options
        )
        stream_df = reader.parquet(
            f"{self._folder.path}/{_format_version_name(version)}/load=*"
        )
        if self._base and version == 0:
            return stream_parquet(
                self._spark, self._base, self.schema, options
            ).unionByName(stream_df)
        return stream_df

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been committed to any version."""
        return self._load_path(load) is not None

    def loads(self) -> list[str]:
        """Return the names of committed loads across all versions."""
        return [
            name.removeprefix("load=")
            for name in self._folder.names("version=*/load=*")
        ]

    def load_count(self) -> int:
        """Count committed loads. The count is monotonic, so it can serve as a sequence number."""
        return self._folder.count("version=*/load=*")

    def append(self, df: DataFrame, load: str) -> bool:
        """Append ``df`` atomically. Return False if the load was already committed."""
        if self.has_load(load):
            return False
        staging_dir = f"_{uuid.uuid4().hex}"
        self._write(df, staging_dir)
        self._folder.rename(
            staging_dir, f"{_format_version_name(self._version())}/load={load}"
        )
        return True

    def replace(self, df: DataFrame, load: str | None = None) -> bool:
        """Write ``df`` as the next version. Return False if the load was already committed."""
        load = load or new_load_name()
        if self.has_load(load):
            return False
        staging_dir = f"_{uuid.uuid4().hex}"
        self._write(df, f"{staging_dir}/load={load}")
        self._folder.rename(staging_dir, _format_version_name(self._version() + 1))
        return True

    def compact(self) -> None:
        """Compact small streaming loads into a single load, preserving the load name history."""
        df = self.read()
        if self._key:
            df = df.repartitionByRange(self._key, F.hash(*df.columns))
        self.replace(df)

    def absorb_base(self) -> None:
        """Copy the ``base`` rows into the table's own layout, if not already copied."""
        if self._base and self._version() == 0:
            self.replace(self.read())

    def _write(self, df: DataFrame, relative_path: str) -> None:
        if self._schema is None:
            self._schema = df.schema.toNullable()
        self.create()
        if df.schema.simpleString() != self.schema.simpleString():
            df = conform_to_schema(df, self.schema, self._defaults)
        if self._key:
            df = df.sortWithinPartitions(self._key)
        writer = df.write.options(**self._write_options).partitionBy(
            *self._partition_by
        )
        writer.parquet(f"{self._folder.path}/{relative_path}")

    def _scan(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(self.schema)
            .parquet(path)
            .select(*self.schema.names)
        )

    def _stored_schema(self) -> StructType | None:
        if not self._folder.exists(_SCHEMA_FILE):
            return None
        return StructType.fromJson(json.loads(self._folder.read_text(_SCHEMA_FILE)))

    def _load_path(self, load: str) -> str | None:
        return self._folder.last(f"version=*/load={validate_load_name(load)}")

    def _version(self) -> int:
        latest_path = self._folder.last("version=*")
        return int(latest_path.rpartition("=")[2]) if latest_path else 0


def _format_version_name(version: int) -> str:
    return f"version={version:010d}"
