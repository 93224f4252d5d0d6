"""Parquet tables in the Spark catalog, updated with a write-then-publish protocol.

Every write goes to a new folder and becomes visible through a DDL statement, so an interrupted
job exposes no partial data. Each append adds one partition to the table, called a load.
Loads are numbered, which lets jobs read incrementally. Supplying a load id makes the append
idempotent, so streaming jobs can safely replay batches.

The tables are ordinary partitioned tables that any Spark SQL query can read. A table supports one
writer at a time, although compaction may run concurrently with appends. A data column whose name
collides with either partition column is escaped with a trailing underscore, which is removed on read.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit
from pyspark.sql.types import StructType

from ledgerline.functions.columns import column_or_null, quoted
from ledgerline.runtime import get_file_system, qualify_path, scratch_folder
from ledgerline.schemas import (
    LONG,
    STRING,
    SchemaError,
    align_columns,
    empty_frame,
    require_columns,
    schema,
)

# The Hive metastore cannot filter on a partition column whose name starts with an underscore.
LOAD_NUMBER = "ledger_load_no"
LOAD_ID = "ledger_load_id"

_LOAD_COLUMNS = schema(**{LOAD_NUMBER: LONG, LOAD_ID: STRING})
_RESERVED_NAME = re.compile(f"(?:{LOAD_NUMBER}|{LOAD_ID})_*", re.IGNORECASE)
# This table property may lag behind the latest load number but is never ahead of it.
_LAST_LOAD_PROPERTY = "ledgerline_last_load"
_NEXT, _PREVIOUS = "__next", "__previous"
_WHOLE_TABLE = "*"
# Retain recently replaced folders, because a running query may still be reading them.
_REPLACED_FOLDERS_TO_RETAIN = 9
_MAX_MERGE_ATTEMPTS = 5


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to a table while it was being rewritten. Nothing was published or lost."""


@dataclass(frozen=True)
class Load:
    """The result of a write: its table, load id, row count and any observed metrics."""

    table: str
    id: str
    rows: int
    observed: Mapping[str, Any] = field(default_factory=dict)


class Increment(NamedTuple):
    """The rows added to a table since a bookmark, and the bookmark to resume from.

    ``is_whole`` means the rows are a full snapshot, because there was no bookmark, the table has since
    been replaced or it is not partitioned by load. ``is_unchanged`` means there are no new loads.
    """

    rows: DataFrame
    bookmark: str
    is_whole: bool
    is_unchanged: bool


class StoredLoad(NamedTuple):
    """A load registered in the catalog, with the bookmark for resuming after it."""

    number: int
    id: str
    bookmark: str

    @property
    def partition(self) -> dict[str, object]:
        return {LOAD_NUMBER: self.number, LOAD_ID: self.id}


class Namespace:
    """A catalog database, created on first write at ``location`` or in the warehouse directory."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name = spark, name
        self._requested_location = location
        self._location: str | None = None
        # Per table, the snapshot folders written by this instance and the live partitions in each.
        self._own_snapshots: dict[str, dict[str, set[str]]] = defaultdict(dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Return a new, empty namespace in the cluster's shared folder, for trial runs."""
        return cls(
            spark, f"ledgerline_{uuid.uuid4().hex}", scratch_folder(spark, "tables")
        )

    @property
    def location(self) -> str:
        """The namespace's root folder. Accessing it creates the namespace if it does not exist."""
        self.create()
        return self._location

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        if self._location is None:
            folder = self._requested_location and qualify_path(
                self.spark, self._requested_location
            )
            location_clause = f"LOCATION {_quote_literal(folder)}" if folder else ""
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} {location_clause}"
            )
            self._location = (
                folder or self.spark.catalog.getDatabase(self.name).locationUri
            )

    def folder_of(self, table: str) -> str:
        """Return the table's root folder, under which each write gets its own subfolder."""
        return f"{self.location}/{table}"

    def identifier(self, table: str) -> str:
        """Return the table's quoted, database-qualified SQL identifier."""
        return f"{quoted(self.name)}.{quoted(table)}"

    # Reading

    def exists(self, table: str) -> bool:
        """Return whether the table has been published."""
        return self._published(table) is not None

    def takes_loads(self, table: str) -> bool:
        """Return whether an existing table is partitioned by load and therefore supports appends."""
        return LOAD_NUMBER in self._with_loads(table).columns

    def has_load(self, table: str, load_id: str) -> bool:
        """Return whether the table contains a load with this id."""
        identifier = self._published(table)
        return identifier is not None and bool(
            self._partitions(identifier, {LOAD_ID: load_id})
        )

    def read(self, table: str, read_schema: StructType | None = None) -> DataFrame:
        """Read a table. With ``read_schema``, validate column names and types and select only those columns."""
        df = _restore_data_columns(self._with_loads(table))
        return (
            df
            if read_schema is None
            else require_columns(df, read_schema, f"{self.name}.{table}")
        )

    def read_or_empty(self, table: str, read_schema: StructType) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table or namespace does not exist."""
        return (
            self.read(table, read_schema)
            if self.exists(table)
            else empty_frame(self.spark, read_schema)
        )

    def read_loads(
        self, table: str, load_ids: Sequence[str], read_schema: StructType
    ) -> DataFrame:
        """Read the given loads without scanning any other files."""
        if not self.exists(table):
            return empty_frame(self.spark, read_schema)
        df = _restore_data_columns(
            self._with_loads(table).filter(col(LOAD_ID).isin(list(load_ids)))
        )
        return df.select(
            *(
                column_or_null(df, column.name, column.dataType)
                for column in read_schema
            )
        )

    def read_since(self, table: str, bookmark: str | None) -> Increment:
        """Read the rows appended since an earlier call returned ``bookmark``, without scanning older files."""
        df = self._with_loads(table)
        if LOAD_NUMBER not in df.columns:
            return Increment(
                _restore_data_columns(df), "", is_whole=True, is_unchanged=False
            )
        identifier = self._published(table)
        latest_load = self._newest_load(identifier)
        last_read = _parse_load(bookmark) if bookmark else None
        is_valid_bookmark = last_read == latest_load or bool(
            last_read and self._partitions(identifier, last_read.partition)
        )
        is_unread = col(LOAD_NUMBER).between(
            last_read.number + 1 if is_valid_bookmark else 1, latest_load.number
        )
        df = _restore_data_columns(df.filter(is_unread))
        return Increment(
            df,
            latest_load.bookmark,
            is_whole=not is_valid_bookmark,
            is_unchanged=last_read == latest_load,
        )

    def load_sizes(self, table: str) -> dict[StoredLoad, int]:
        """Return the size in bytes of each load in the table, oldest first."""
        identifier, sizes = self._published(table), {}
        for load in sorted(map(_parse_load, self._partitions(identifier))):
            fs, folder = get_file_system(
                self.spark, self._folder_of_load(identifier, load)
            )
            sizes[load] = fs.getContentSummary(folder).getLength()
        return sizes

    def tables(self) -> list[str]:
        """List the names of the namespace's tables and views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return [row.tableName for row in table_rows if not row.isTemporary]

    def properties(self, table: str) -> dict[str, str]:
        """Return the table's ``ledgerline.*`` properties, or an empty dict if the table does not exist."""
        identifier = self._published(table)
        if identifier is None:
            return {}
        property_rows = self.spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect()
        return {
            key: value for key, value in property_rows if key.startswith("ledgerline.")
        }

    # Writing

    def set_properties(self, table: str, properties: Mapping[str, object]) -> None:
        """Set properties on an existing table. They persist until the table is replaced."""
        self.spark.sql(
            f"ALTER TABLE {self._claim(table)} SET {_format_table_properties(properties)}"
        )

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add columns to an existing table. The new columns are null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self._claim(table)} ADD COLUMNS ({columns.toNullable().toDDL()})"
        )

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a view. Its source tables are resolved each time it is queried."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier(view)} AS {query}")

    def start_bucketed(self, table: str, column: str, buckets: int) -> None:
        """Create or recreate an empty table with one string column, which Spark buckets and sorts on insert."""
        folder = self._new_folder(table)
        self._unregister(table)
        self.spark.sql(
            f"CREATE TABLE {self.identifier(table)} ({quoted(column)} STRING) USING parquet"
            f" CLUSTERED BY ({quoted(column)}) SORTED BY ({quoted(column)}) INTO {buckets} BUCKETS"
            f" LOCATION {_quote_literal(folder)}"
        )

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet data as a table that can be read and replaced, but not appended to."""
        self.create()
        location_literal = _quote_literal(qualify_path(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {self.identifier(table)} USING parquet LOCATION {location_literal}"
        )
        if _is_partitioned(self.spark, path):
            self.spark.sql(f"ALTER TABLE {self.identifier(table)} RECOVER PARTITIONS")

    def clone(self, table: str, path: str) -> None:
        """Create an appendable table from existing Parquet data without modifying the source.

        An unpartitioned folder is registered in place as the first load, regardless of size. A single
        file or a partitioned folder cannot serve as a partition, so it is copied.
        """
        df = self.spark.read.parquet(path)
        fs, hadoop_path = get_file_system(self.spark, path)
        is_unpartitioned_folder = fs.getFileStatus(
            hadoop_path
        ).isDirectory() and not _is_partitioned(self.spark, path)
        if is_unpartitioned_folder and _escape_reserved_columns(df) is df:
            self._publish(
                table,
                df.schema,
                qualify_path(self.spark, path),
                load_id=uuid.uuid4().hex,
            )
        else:
            self.replace(table, df)

    def append(
        self,
        table: str,
        df: DataFrame,
        load_id: str | None = None,
        observe: Mapping[str, Column] | None = None,
    ) -> Load:
        """Append rows by column name, creating the table or evolving its schema as needed.

        Added columns are null for existing rows, and missing columns are null for new rows. Column
        types never change. An empty DataFrame leaves an existing table's data and schema unchanged.
        If the table already has a load with the given id, nothing is written.
        """
        if not self.exists(table):
            return self.replace(table, df, load_id=load_id, observe=observe)
        identifier = self._claim(table)
        target_df = self.spark.table(identifier)
        if LOAD_NUMBER not in target_df.columns:
            raise SchemaError(
                f"{identifier} is not split into loads; start it with clone() or replace()"
            )
        if load_id and self.has_load(table, load_id):
            return Load(table, load_id, 0)

        df, new_columns = align_columns(
            _escape_reserved_columns(df),
            target_df.drop(*_LOAD_COLUMNS.names).schema,
            identifier,
        )
        folder = self._new_folder(table)
        load = _write(table, df, folder, load_id, observe)
        if load.rows and new_columns:
            self.add_columns(table, new_columns)
        if load.rows or load_id:
            load_number = self._newest_load(identifier).number + 1
            self._add_partitions(
                identifier, [({LOAD_NUMBER: load_number, LOAD_ID: load.id}, folder)]
            )
            self.set_properties(table, {_LAST_LOAD_PROPERTY: load_number})
        else:
            self._discard(folder)
        return load

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        properties: Mapping[str, object] | None = None,
        load_id: str | None = None,
        observe: Mapping[str, Column] | None = None,
        read_through: str | None = None,
    ) -> Load:
        """Replace a table's data, schema and properties together. ``df`` may read from the same table.

        If it does, pass the bookmark of that read as ``read_through``. If a load has been added by the
        time the data is written, the table is left unchanged and ``ConcurrentWriteError`` is raised.
        """
        folder = self._new_folder(table)
        df = _escape_reserved_columns(df)
        load = _write(table, df, folder, load_id, observe, partition_by)
        if read_through and not self.read_since(table, read_through).is_unchanged:
            self._discard(folder)
            raise ConcurrentWriteError(
                f"{self.identifier(table)} was written meanwhile; run the job again"
            )
        self._publish(table, df.schema, folder, load.id, partition_by, properties)
        self._retire_snapshots(table, folder, {_WHOLE_TABLE})
        return load

    def replace_partitions(self, table: str, df: DataFrame, column: str) -> Load:
        """Replace the calendar periods that ``rows`` fall into, one by one, and keep the others."""
        if not self.exists(table):
            return self.replace(table, df, partition_by=column)
        identifier = self._claim(table)
        folder = self._new_folder(table)
        partition_value = coalesce(col(column).cast(STRING), lit(""))
        load = _write(
            table, df, folder, None, {"periods": collect_set(partition_value)}, column
        )
        periods = set(load.observed["periods"])
        existing_partitions = self._partitions(identifier)
        if not all(re.fullmatch("[0-9+-]+", period) for period in periods):
            raise SchemaError(
                f"{identifier}: {column} must hold calendar periods, such as 2025-04"
            )
        folders = {period: f"{folder}/{column}={period}" for period in sorted(periods)}
        for period in [
            period for period in folders if f"{column}={period}" in existing_partitions
        ]:
            alter_clause = f"{_format_partition_spec({column: period})} SET LOCATION {_quote_literal(folders.pop(period))}"
            self.spark.sql(f"ALTER TABLE {identifier} {alter_clause}")
        self._add_partitions(
            identifier,
            [({column: period}, location) for period, location in folders.items()],
        )
        self._retire_snapshots(table, folder, periods)
        return load

    def merge(
        self, table: str, load_groups: Sequence[Sequence[StoredLoad]]
    ) -> list[Load]:
        """Compact each group of consecutive loads into one, reusing the number and id of its last load.

        All other loads stay in place, including any that are appended concurrently.
        """
        identifier = self._claim(table)
        compacted_folders = {}
        compacted_loads = []
        for first, *_, last in load_groups:
            df = self.spark.table(identifier).filter(
                col(LOAD_NUMBER).between(first.number, last.number)
            )
            compacted_folders[last] = self._new_folder(table)
            df = df.drop(*_LOAD_COLUMNS.names).hint("rebalance")
            compacted_loads.append(
                _write(table, df, compacted_folders[last], last.id, None)
            )
        superseded_loads = {load for group in load_groups for load in group[:-1]}

        get_folder = cache(partial(self._folder_of_load, identifier))
        for _ in range(_MAX_MERGE_ATTEMPTS):
            loads, table_schema, properties = expected_state = self._state(table)
            if not loads >= superseded_loads | compacted_folders.keys():
                break
            self._draft(
                table,
                table_schema,
                self._new_folder(table),
                None,
                properties | {_LAST_LOAD_PROPERTY: max(loads).number},
            )
            partitions = [
                (load.partition, compacted_folders.get(load) or get_folder(load))
                for load in loads - superseded_loads
            ]
            self._add_partitions(self.identifier(table + _NEXT), partitions)
            # Rename the table before checking its state, so no concurrent append goes undetected.
            self._set_aside(table)
            if self._state(table + _PREVIOUS) == expected_state:
                self._promote_draft(table)
                return compacted_loads
            self._claim(table)
        raise ConcurrentWriteError(
            f"{identifier} was replaced or kept changing while its loads were merged"
        )

    # Internal catalog operations

    def _publish(
        self,
        table: str,
        table_schema: StructType,
        folder: str,
        load_id: str,
        partition_by: str | None = None,
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Register a folder as a staging table, then rename it to the target table."""
        staging_table = self._draft(
            table, table_schema, folder, partition_by, properties
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {staging_table} RECOVER PARTITIONS")
        else:
            self._add_partitions(
                staging_table, [({LOAD_NUMBER: 1, LOAD_ID: load_id}, folder)]
            )
        if self.exists(table):
            self._set_aside(table)
        self._promote_draft(table)

    def _draft(
        self,
        table: str,
        table_schema: StructType,
        folder: str,
        partition_by: str | None,
        properties: Mapping[str, object] | None,
    ) -> str:
        staging_table = self.identifier(table + _NEXT)
        partition_columns = [partition_by] if partition_by else _LOAD_COLUMNS.names
        full_schema = StructType(
            [*table_schema, *([] if partition_by else _LOAD_COLUMNS)]
        ).toNullable()
        self.create()
        self._unregister(table + _NEXT)
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({full_schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
            f" LOCATION {_quote_literal(folder)} {_format_table_properties(properties)}"
        )
        return staging_table

    def _set_aside(self, table: str) -> None:
        """Rename the table to a backup that readers use until the staging table is promoted, even after a crash."""
        self._require_external(self._claim(table))
        self._unregister(table + _PREVIOUS)
        self._rename(table, table + _PREVIOUS)

    def _promote_draft(self, table: str) -> None:
        self._rename(table + _NEXT, table)
        self._unregister(table + _PREVIOUS)

    def _published(self, table: str) -> str | None:
        # Check the table name again, in case a replacement completed between the first two lookups.
        candidates = (
            self.identifier(table),
            self.identifier(table + _PREVIOUS),
            self.identifier(table),
        )
        return next(filter(self.spark.catalog.tableExists, candidates), None)

    def _claim(self, table: str) -> str:
        """Return an existing table's identifier, first rolling back any interrupted replacement."""
        if not self.spark.catalog.tableExists(self.identifier(table)):
            self._rename(table + _PREVIOUS, table)
        return self.identifier(table)

    def _with_loads(self, table: str) -> DataFrame:
        identifier = self._published(table) or self.identifier(table)
        self.spark.catalog.refreshTable(identifier)
        df = self.spark.table(identifier)
        # A partition filter makes Spark plan with the actual file sizes instead of "unknown".
        return df.filter(col(LOAD_NUMBER) > 0) if LOAD_NUMBER in df.columns else df

    def _partitions(
        self, identifier: str, spec: Mapping[str, object] | None = None
    ) -> set[str]:
        query = f"SHOW PARTITIONS {identifier} {_format_partition_spec(spec) if spec else ''}"
        return {name for (name,) in self.spark.sql(query).collect()}

    def _newest_load(self, identifier: str) -> StoredLoad:
        """Find the latest load by searching forward from the last recorded one, to avoid listing all partitions."""
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())
        load_number = int(properties.get(_LAST_LOAD_PROPERTY, 1))
        latest_partition = None
        while partitions := self._partitions(identifier, {LOAD_NUMBER: load_number}):
            load_number = load_number + 1
            latest_partition = max(partitions)
        return _parse_load(latest_partition)

    def _folder_of_load(self, identifier: str, load: StoredLoad) -> str:
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {identifier} {_format_partition_spec(load.partition)}"
        ).collect()
        details = metadata[
            [row.col_name for row in metadata].index(
                "# Detailed Partition Information"
            ) :
        ]
        return next(row.data_type for row in details if row.col_name == "Location")

    def _state(self, table: str) -> tuple[set[StoredLoad], StructType, dict[str, str]]:
        """Return the table's loads, stored schema and properties."""
        identifier = self.identifier(table)
        self.spark.catalog.refreshTable(identifier)
        table_schema = self.spark.table(identifier).drop(*_LOAD_COLUMNS.names).schema
        return (
            set(map(_parse_load, self._partitions(identifier))),
            table_schema,
            self.properties(table),
        )

    def _add_partitions(
        self, identifier: str, partitions: Sequence[tuple[Mapping[str, object], str]]
    ) -> None:
        if partitions:
            clauses = (
                f"{_format_partition_spec(spec)} LOCATION {_quote_literal(folder)}"
                for spec, folder in partitions
            )
            self.spark.sql(f"ALTER TABLE {identifier} ADD {' '.join(clauses)}")

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.identifier(table)} RENAME TO {self.identifier(new_name)}"
        )

    def _require_external(self, identifier: str) -> None:
        if self.spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise SchemaError(
                f"{identifier} is not external; replacing it would delete data"
            )

    def _unregister(self, table: str) -> None:
        """Drop an intermediate table from the catalog without deleting its files."""
        if self.spark.catalog.tableExists(self.identifier(table)):
            self._require_external(self.identifier(table))
            self.spark.sql(f"DROP TABLE {self.identifier(table)}")

    def _new_folder(self, table: str) -> str:
        return f"{self.folder_of(table)}/{uuid.uuid4().hex}"

    def _retire_snapshots(
        self, table: str, new_folder: str, partitions: set[str]
    ) -> None:
        """Expire old snapshots written by this instance so they do not accumulate in a long-running job."""
        snapshots = self._own_snapshots[table]
        for live_partitions in snapshots.values():
            live_partitions -= partitions
        snapshots[new_folder] = partitions
        replaced_folders = [
            folder
            for folder, live_partitions in snapshots.items()
            if not live_partitions
        ]
        for folder in replaced_folders[:-_REPLACED_FOLDERS_TO_RETAIN]:
            self._discard(folder)
            del snapshots[folder]

    def _discard(self, folder: str) -> None:
        """Delete a folder that this instance created and that no table references."""
        fs, path = get_file_system(self.spark, folder)
        fs.delete(path, True)


def _write(
    table: str,
    df: DataFrame,
    folder: str,
    load_id: str | None,
    observe: Mapping[str, Column] | None,
    partition_by: str | None = None,
) -> Load:
    """Write ``df`` to a new folder, collecting the row count and observed metrics in the same pass."""
    observation = Observation()
    metric_columns = (value.alias(name) for name, value in (observe or {}).items())
    observed_df = df.observe(observation, count("*").alias("rows"), *metric_columns)
    observed_df.write.parquet(folder, partitionBy=partition_by)
    metrics = observation.get
    return Load(table, load_id or uuid.uuid4().hex, metrics.pop("rows"), metrics)


def _parse_load(partition: str) -> StoredLoad:
    load_number, load_id = (
        unquote(part.partition("=")[2]) for part in partition.split("/")
    )
    return StoredLoad(int(load_number), load_id, partition)


def _escape_reserved_columns(df: DataFrame) -> DataFrame:
    names = [name + "_" * bool(_RESERVED_NAME.fullmatch(name)) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _restore_data_columns(stored_df: DataFrame) -> DataFrame:
    """Drop the load partition columns and unescape data columns that use reserved names."""
    df = stored_df.drop(*_LOAD_COLUMNS.names)
    names = [
        name[:-1] if _RESERVED_NAME.fullmatch(name) else name for name in df.columns
    ]
    return df if names == df.columns else df.toDF(*names)


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    fs, partition_glob = get_file_system(spark, f"{path}/*=*")
    return bool(fs.globStatus(partition_glob))


def _quote_literal(text: object) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_spec(spec: Mapping[str, object]) -> str:
    pairs = (
        f"{quoted(column)} = {_quote_literal(value)}" for column, value in spec.items()
    )
    return f"PARTITION ({', '.join(pairs)})"


def _format_table_properties(properties: Mapping[str, object] | None) -> str:
    pairs = [
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in (properties or {}).items()
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})" if pairs else ""
