"""Versioned catalog tables whose data and schema are replaced together.

Spark's built-in catalog cannot replace a table safely: an overwrite deletes the old files before
the new ones exist. This module writes each version to a separate folder and updates the catalog
entry only once the write is complete. Earlier versions remain readable::

    <warehouse>/<database>/<table>/data/<id>/    the Parquet files of one version
    <warehouse>/<database>/<table>/history/      one record per publish, rollback or expiry

The history record is written last and serves as the commit point. The catalog is synced with the
history immediately after an error, or on the next read if the process was killed.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortmill.functions.names import quoted
from cohortmill.sources import storage
from cohortmill.sources.journal import Journal
from cohortmill.sources.parquet import COMPRESSION, read_parquet, write_parquet

DATA_CODEC_KEY = "write.parquet.compression-codec"
METADATA_CODEC_KEY = "write.metadata.compression-codec"

# Properties recorded on every published table: file format, data codec and metadata codec.
TABLE_PROPERTIES = {
    "format": "parquet",
    DATA_CODEC_KEY: "snappy",
    METADATA_CODEC_KEY: "gzip",
}

Audit = Callable[[DataFrame], None]

# Data folders created by this process, by fully qualified path: those with a publish in progress,
# and the rest with their cleanup callbacks. No other folder is ever deleted.
_active_publications: set[str] = set()
_removers: dict[str, Callable[[], None]] = {}


@dataclass(frozen=True)
class TableTarget:
    """The destination of a published table.

    A ``provider`` other than ``parquet`` names a table format with its own atomic replacement and
    history, such as Iceberg; ``catalog`` is then the catalog configured for it on the session.
    """

    warehouse: str
    database: str
    table: str
    catalog: str | None = None
    provider: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=TABLE_PROPERTIES.copy)

    @property
    def namespace(self) -> str:
        """The database's qualified and quoted name."""
        return quoted(*filter(None, (self.catalog, self.database)))

    @property
    def name(self) -> str:
        """The table's qualified and quoted name."""
        return f"{self.namespace}.{quoted(self.table)}"

    @property
    def folder(self) -> str:
        """The table's root folder in the warehouse."""
        return storage.join(self.warehouse, self.database, self.table)


@dataclass(frozen=True)
class TableVersion:
    """A published version of a table. ``data_folder`` is relative to the table's root folder."""

    number: int
    data_folder: str
    schema: dict[str, Any]

    @property
    def struct_type(self) -> StructType:
        """The schema that the version was published with."""
        return StructType.fromJson(self.schema)

    def folder(self, target: TableTarget) -> str:
        """Return the path to this version's data files."""
        return storage.join(target.folder, self.data_folder)

    def read(self, spark: SparkSession, target: TableTarget) -> DataFrame:
        """Read this version as a DataFrame."""
        return read_parquet(spark, self.folder(target), self.struct_type)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return a DataFrame that selects from it."""
    df.createOrReplaceTempView(quoted(name))
    return df.sparkSession.sql(f"SELECT * FROM {quoted(name)}")


def ensure_database(spark: SparkSession, target: TableTarget) -> None:
    """Create the target database in the warehouse if it does not exist."""
    location = storage.qualify_path(
        spark, storage.join(target.warehouse, target.database)
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {target.namespace} LOCATION {_to_sql_literal(location)}"
    )


def read_table(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Read the current version through the catalog, regardless of which process committed it."""
    _sync_catalog_with_history(spark, target)
    return spark.table(target.name)


def read_current(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Read the current version from its data folder without modifying the catalog."""
    version = get_current_version(spark, target)
    return version.read(spark, target) if version else spark.table(target.name)


def is_published(spark: SparkSession, target: TableTarget) -> bool:
    """Sync the catalog with the history and return whether the target table exists."""
    _sync_catalog_with_history(spark, target)
    return spark.catalog.tableExists(target.name)


def replace_table(df: DataFrame, target: TableTarget, *audits: Audit) -> None:
    """Create the table from ``df``, or replace both its data and its schema.

    Audits run before the new data is visible to readers and reject it by raising. If an audit
    raises, or the write fails or is interrupted, the previous table stays intact. ``df`` may read
    from the table it replaces. Assumes a single writer per table at a time.
    """
    if target.provider != "parquet":
        _replace_through_provider(df, target, *audits)
        return
    spark = df.sparkSession
    _check_not_managed_table(spark, target)
    with _stage_data(df, target) as (data_folder, staged_df):
        for audit in audits:
            audit(staged_df)
        last_entry = _get_history_journal(spark, target).last()
        number = last_entry["published"] + 1 if last_entry else 1
        version = TableVersion(number, data_folder, staged_df.schema.jsonValue())
        _set_current_version(spark, target, version, published=number)


def get_current_version(
    spark: SparkSession, target: TableTarget
) -> TableVersion | None:
    """Return the table's current version, or ``None`` if none has been published."""
    last_entry = _get_history_journal(spark, target).last()
    return TableVersion(**last_entry["version"]) if last_entry else None


def list_versions(
    spark: SparkSession, target: TableTarget, with_expired: bool = False
) -> list[TableVersion]:
    """List the versions published by any process, oldest first."""
    versions = {}
    for entry in _get_history_journal(spark, target).entries():
        version = TableVersion(**entry.get("moved", entry["version"]))
        versions[version.number] = version
        if not with_expired:
            for number in entry.get("expired", ()):
                versions.pop(number, None)
    return list(versions.values())


def read_version(spark: SparkSession, target: TableTarget, number: int) -> DataFrame:
    """Read the table as of the given version."""
    return _find(list_versions(spark, target), number, target).read(spark, target)


def roll_back(spark: SparkSession, target: TableTarget, number: int) -> None:
    """Roll back to an earlier version. Metadata only: no data is read, written or deleted."""
    version = _find(list_versions(spark, target), number, target)
    _set_current_version(
        spark,
        target,
        version,
        published=_get_history_journal(spark, target).last()["published"],
    )


def mark_versions_expired(
    spark: SparkSession, target: TableTarget, numbers: Sequence[int]
) -> None:
    """Expire versions so that no process can read or roll back to them. Their files are kept."""
    history = _get_history_journal(spark, target)
    last_entry = history.last()
    current = last_entry["version"]
    published = last_entry["published"]
    if current["number"] in numbers:
        raise ValueError(f"the current version of {target.name} cannot expire")
    history.append(
        {"version": current, "published": published, "expired": list(numbers)}
    )


def rewrite_version(df: DataFrame, target: TableTarget, version: TableVersion) -> None:
    """Overwrite all of a version's data with ``df``, which must have the same schema.

    The data is first written to a staging folder, which serves reads while the original folder is
    overwritten. If interrupted at any point, the version has either all old rows or all new ones.
    """
    spark = df.sparkSession
    with _stage_data(df, target) as (staging_folder, staged_df):
        _record_version_relocation(
            spark, target, replace(version, data_folder=staging_folder)
        )
        write_parquet(staged_df, version.folder(target), _get_compression_codec(target))
        _record_version_relocation(spark, target, version)


def list_data_folders(spark: SparkSession, target: TableTarget) -> list[str]:
    """List all of the table's data folders, including those left by interrupted writes."""
    root = storage.join(target.folder, "data")
    return [
        storage.join(root, name) for name in sorted(storage.list_folder(spark, root))
    ]


def list_unused_folders(spark: SparkSession, target: TableTarget) -> list[str]:
    """List the data folders orphaned by expired versions and interrupted writes."""
    referenced_folders = {
        version.folder(target) for version in list_versions(spark, target)
    }
    return [
        folder
        for folder in list_data_folders(spark, target)
        if folder not in referenced_folders
        and storage.qualify_path(spark, folder) not in _active_publications
    ]


def remove_if_own(spark: SparkSession, folder: str) -> bool:
    """Delete a data folder if this process created it, and return whether it was deleted."""
    qualified_path = storage.qualify_path(spark, folder)
    if qualified_path not in _removers:
        return False
    _removers[qualified_path]()
    if storage.exists(spark, qualified_path):
        return False
    del _removers[qualified_path]
    return True


def _get_history_journal(spark: SparkSession, target: TableTarget) -> Journal:
    compressed = target.properties.get(METADATA_CODEC_KEY) == "gzip"
    return Journal(spark, storage.join(target.folder, "history"), compressed)


def _find(
    versions: list[TableVersion], number: int, target: TableTarget
) -> TableVersion:
    for version in versions:
        if version.number == number:
            return version
    raise LookupError(f"{target.name} has no version {number}, or it has expired")


def _check_not_managed_table(spark: SparkSession, target: TableTarget) -> None:
    """Reject an existing non-external table, since replacing a managed one deletes its files."""
    name = target.name
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} exists and is no external table; drop it or choose another name"
        )


def _get_compression_codec(target: TableTarget) -> str:
    return target.properties.get(DATA_CODEC_KEY, COMPRESSION)


@contextmanager
def _stage_data(df: DataFrame, target: TableTarget) -> Iterator[tuple[str, DataFrame]]:
    """Stage ``df`` in a new folder, deleted on exit unless the last history entry references it."""
    spark = df.sparkSession
    name, cleanup = storage.make_unique_folder(
        spark, storage.join(target.folder, "data")
    )
    data_folder = f"data/{name}"
    qualified_path = storage.qualify_path(
        spark, storage.join(target.folder, data_folder)
    )
    _active_publications.add(qualified_path)
    try:
        yield data_folder, write_parquet(
            df, qualified_path, _get_compression_codec(target)
        )
    finally:
        _removers[qualified_path] = cleanup
        _active_publications.remove(qualified_path)
        last_entry = _get_history_journal(spark, target).last()
        if (
            not last_entry
            or last_entry.get("moved", last_entry["version"])["data_folder"]
            != data_folder
        ):
            remove_if_own(spark, qualified_path)


def _record_version_relocation(
    spark: SparkSession, target: TableTarget, moved: TableVersion
) -> None:
    """Record a version's new data folder without changing which version is current."""
    last_entry = _get_history_journal(spark, target).last()
    current = TableVersion(**last_entry["version"])
    current = moved if moved.number == current.number else current
    _set_current_version(
        spark, target, current, published=last_entry["published"], moved=asdict(moved)
    )


def _set_current_version(
    spark: SparkSession, target: TableTarget, version: TableVersion, **details: Any
) -> None:
    """Update the catalog, then commit to the history. The catalog is resynced even on failure."""
    try:
        if _get_registered_location(spark, target) != version.data_folder:
            _point_name_at(spark, target, version)
        _get_history_journal(spark, target).append(
            {"version": asdict(version), **details}
        )
    finally:
        _sync_catalog_with_history(spark, target)


def _sync_catalog_with_history(spark: SparkSession, target: TableTarget) -> None:
    """Make the name stand for the current version, or for nothing if none was ever completed."""
    if target.provider != "parquet":
        return
    version = get_current_version(spark, target)
    registered_folder = _get_registered_location(spark, target)
    if version is None:
        if registered_folder and storage.exists(
            spark, storage.join(target.folder, "data")
        ):
            spark.sql(f"DROP TABLE {target.name}")
    elif registered_folder == version.data_folder:
        spark.catalog.refreshTable(target.name)
    else:
        _point_name_at(spark, target, version)


def _get_registered_location(spark: SparkSession, target: TableTarget) -> str | None:
    """Return the relative data folder registered for the table in the catalog, if any."""
    if not spark.catalog.tableExists(target.name):
        return None
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {target.name}").collect()
    location = {row.col_name: row.data_type for row in metadata_rows}.get(
        "Location", ""
    )
    match = re.search(r"data/[0-9a-f]{32}$", location)
    return match[0] if match else None


def _point_name_at(
    spark: SparkSession, target: TableTarget, version: TableVersion
) -> None:
    """Point the catalog entry at the version's folder, recreating it if the schema changed."""
    _check_not_managed_table(spark, target)
    location = _to_sql_literal(storage.qualify_path(spark, version.folder(target)))
    schema = version.struct_type
    properties = {**target.properties, "cohortmill.version": str(version.number)}
    assignments = ", ".join(
        f"{_to_sql_literal(k)} = {_to_sql_literal(v)}" for k, v in properties.items()
    )

    if (
        spark.catalog.tableExists(target.name)
        and spark.table(target.name).schema == schema
    ):
        spark.sql(f"ALTER TABLE {target.name} SET LOCATION {location}")
        spark.sql(f"ALTER TABLE {target.name} SET TBLPROPERTIES ({assignments})")
        spark.catalog.refreshTable(target.name)
        return
    ensure_database(spark, target)
    spark.sql(f"DROP TABLE IF EXISTS {target.name}")
    spark.sql(
        f"CREATE TABLE {target.name} ({schema.toDDL()}) USING parquet "
        f"LOCATION {location} TBLPROPERTIES ({assignments})"
    )


def _replace_through_provider(
    df: DataFrame, target: TableTarget, *audits: Audit
) -> None:
    for audit in audits:
        audit(df)
    ensure_database(df.sparkSession, target)
    writer = df.writeTo(target.name).using(target.provider)
    for name, value in {**target.properties, "location": target.folder}.items():
        writer = writer.tableProperty(name, value)
    writer.createOrReplace()


def _to_sql_literal(text: str) -> str:
    """Quote text as an SQL literal, escaping braces as Spark expands ``${...}`` even in quotes."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
