"""JDBC access to election tables stored in a relational database."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.checks import too_long
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.schemas import INT, MAX_TEXT_LENGTH, TIME, TableSpec
from tallyhouse.session import cached
from tallyhouse.sources.tables import validate_load_name, new_load_name

NUM_CONNECTIONS = 8

_LOADS_TABLE = "table_loads"
_SQL_TYPES = {INT: "INTEGER", TIME: "TIMESTAMP"}

# Unbounded text type for dialects that don't use TEXT.
_LONG_TEXT_TYPES = {"derby": "CLOB", "db2": "CLOB", "oracle": "CLOB"}

# Maximum units per character for dialects that measure VARCHAR in UTF-16 code units or bytes.
_UNITS_PER_CHARACTER = {"derby": 2, "db2": 4, "oracle": 4}


def build_key_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build disjoint predicates from ascending ``boundaries``, covering all keys including null."""
    # Skip boundaries containing backslashes, whose escaping rules vary by dialect.
    quoted = [
        "'" + bound.replace("'", "''") + "'"
        for bound in boundaries
        if "\\" not in bound
    ]
    if not quoted:
        return ["1 = 1"]
    ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(quoted)
    ]
    return [
        f"{column} IS NULL",
        f"{column} < {quoted[0]}",
        *ranges,
        f"{column} >= {quoted[-1]}",
    ]


class JdbcTable:
    """A JDBC-backed ``Table`` whose constraints are also declared in the database.

    Executors write each load to a staging table in parallel. A single transaction then inserts it
    into the target table and records the load name. Reads are partitioned into ``connections``
    evenly sized key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        spec: TableSpec,
        properties: Mapping[str, str] | None = None,
        connections: int = NUM_CONNECTIONS,
    ):
        self._spark = spark
        self._url = url
        self._spec = spec
        self._properties = dict(properties or {})
        self._connections = connections
        self._cuts: list[str] = []
        self._cut_at_load = 0

    def create(self) -> None:
        """Create the target table and the load tracking table if they do not exist."""
        columns = ", ".join(map(self._column_definition, self._spec.schema.names))
        self._create_if_absent(self._spec.name, columns)
        self._create_if_absent(
            _LOADS_TABLE, "load_name VARCHAR(255) NOT NULL PRIMARY KEY"
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        df = self._spark.read.jdbc(
            self._url,
            self._spec.name,
            predicates=build_key_range_predicates(self._spec.key, self._key_cuts()),
            properties={
                **self._properties,
                "preferTimestampNTZ": "true",
                "fetchsize": "10000",
            },
        )
        return conform_to_schema(
            df.toDF(*map(str.lower, df.columns)), self._spec.schema, {}
        )

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been committed."""
        self.create()
        return (
            self._count(f"{_LOADS_TABLE} WHERE load_name = {self._load_literal(load)}")
            > 0
        )

    def load_count(self) -> int:
        """Return the number of committed loads, which grows with every write by the library."""
        self.create()
        return self._count(f"{_LOADS_TABLE} WHERE load_name LIKE '{self._spec.name}/%'")

    def append(self, rows: DataFrame, load: str) -> bool:
        """Append ``rows`` atomically. Return False if the load was already committed."""
        return self._load(rows, load, first=[])

    def replace(self, rows: DataFrame, load: str | None = None) -> bool:
        """Overwrite the table with ``rows``, which may be derived from its current contents.

        Return False if the load was already committed.
        """
        return self._load(
            rows, load or new_load_name(), first=[f"DELETE FROM {self._spec.name}"]
        )

    def _key_cuts(self) -> list[str]:
        """Return the boundary keys that split the table into even partitions.

        Boundaries are read from the key index and cached until the load count more than doubles.
        """
        name, key = self._spec.name, self._spec.key
        load_count = self.load_count() if self._exists(_LOADS_TABLE) else 0
        if self._cuts and load_count <= 2 * self._cut_at_load:
            return self._cuts
        non_null_source = f"{name} WHERE {key} IS NOT NULL"
        row_count = self._count(non_null_source)
        boundaries = []
        with self._transaction() as connection:
            for partition in range(1, self._connections):
                result_set = connection.createStatement().executeQuery(
                    f"SELECT {key} FROM {non_null_source} ORDER BY {key} "
                    f"OFFSET {partition * row_count // self._connections} ROWS FETCH FIRST 1 ROWS ONLY"
                )
                if result_set.next():
                    boundaries.append(result_set.getString(1))
        self._cuts, self._cut_at_load = list(dict.fromkeys(boundaries)), load_count
        return self._cuts

    def _load(self, rows: DataFrame, load: str, first: Sequence[str]) -> bool:
        if self.has_load(load):
            return False
        spec, names = self._spec, self._spec.schema.names
        staging_table = f"{spec.name}_{uuid.uuid4().hex}"
        select_list = ", ".join(
            f'CAST("{name}" AS {self._sql_type(name)})' for name in names
        )
        columns = ", ".join(names)
        try:
            self._stage(
                conform_to_schema(rows, spec.schema, spec.defaults), staging_table
            )
            self._execute(
                *first,
                f"INSERT INTO {spec.name} ({columns}) SELECT {select_list} FROM {staging_table}",
                f"INSERT INTO {_LOADS_TABLE} VALUES ({self._load_literal(load)})",
            )
        finally:
            if self._exists(staging_table):
                self._execute(f"DROP TABLE {staging_table}")
        return True

    def _stage(self, rows: DataFrame, staging_table: str) -> None:
        """Stage ``rows`` and verify the count: a task retried after committing adds duplicates."""
        with cached(rows):
            expected_count, invalid_count = rows.agg(
                F.count("*"), F.count_if(too_long(self._spec))
            ).first()
            if invalid_count:
                raise ValueError(
                    f"{invalid_count} rows hold text that is too long for {self._spec.name}"
                )
            writer = rows.write.options(
                numPartitions=self._connections, batchsize=10000
            )
            writer.jdbc(self._url, staging_table, properties=self._properties)
        if self._count(staging_table) != expected_count:
            raise RuntimeError(
                f"{staging_table} did not receive each row once; run the load again"
            )

    def _sql_type(self, name: str) -> str:
        dialect = self._url.split(":")[1]
        if name in self._spec.unbounded_text:
            return _LONG_TEXT_TYPES.get(dialect, "TEXT")
        if name in self._spec.bounded_text:
            return f"VARCHAR({MAX_TEXT_LENGTH * _UNITS_PER_CHARACTER.get(dialect, 1)})"
        return _SQL_TYPES[self._spec.schema[name].dataType]

    def _column_definition(self, name: str) -> str:
        ddl_parts = [name, self._sql_type(name)]
        if name in self._spec.defaults:
            ddl_parts.append(f"DEFAULT {self._spec.defaults[name]}")
        if name == self._spec.key:
            ddl_parts.append(
                "NOT NULL PRIMARY KEY" if self._spec.key_required else "UNIQUE"
            )
        return " ".join(ddl_parts)

    def _load_literal(self, load: str) -> str:
        return f"'{self._spec.name}/{validate_load_name(load)}'"

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _count(self, source: str) -> int:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {source}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _exists(self, table: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            return metadata.getTables(
                None, connection.getSchema(), identifier, None
            ).next()

    def _create_if_absent(self, table: str, columns: str) -> None:
        if not self._exists(table):
            self._execute(f"CREATE TABLE {table} ({columns})")
