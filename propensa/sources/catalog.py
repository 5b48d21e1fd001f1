"""Read catalog tables by name and overwrite them in full or by partition."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from propensa.sources.conform import conform
from propensa.sources.files import rebalance_for_write, exists, full_sized_files

MIB = 1024 * 1024


@dataclass(frozen=True)
class StorageFormat:
    """A file format, its writer options, and whether to compact files at the cost of a shuffle."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    compact: bool = False


PARQUET = StorageFormat("parquet")

# The warehouse's ORC layout: ZLIB, 128 MiB blocks and stripes, an index entry per 100,000 rows.
ORC = StorageFormat(
    "orc",
    {
        "orc.compress": "ZLIB",
        "orc.block.size": str(128 * MIB),
        "orc.stripe.size": str(128 * MIB),
        "orc.create.index": "true",
        "orc.row.index.stride": "100000",
    },
    compact=True,
)


@dataclass(frozen=True)
class Table:
    """A catalog table identifier. Both parts are validated, so it is safe to interpolate in SQL."""

    database: str
    name: str

    def __post_init__(self) -> None:
        for kind, value in (("database", self.database), ("table", self.name)):
            if not re.fullmatch(r"\w+", value or "", re.ASCII):
                raise ValueError(
                    f"A {kind} name of letters, digits or _ is needed, not {value!r}."
                )

    @classmethod
    def parse(cls, qualified_name: str) -> Table:
        """Parse a ``database.table`` identifier."""
        database, _, name = qualified_name.rpartition(".")
        return cls(database, name)

    def __str__(self) -> str:
        return f"`{self.database}`.`{self.name}`"


def read_table(
    spark: SparkSession,
    table: Table,
    schema: StructType | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Read a table, enforcing ``schema`` if provided."""
    if not spark.catalog.tableExists(str(table)):
        raise LookupError(f"The table {table} does not exist.")
    frame = spark.table(str(table))
    return frame if schema is None else conform(frame, schema, str(table), keep_others)


def replace_table(
    frame: DataFrame,
    table: Table,
    storage: StorageFormat = PARQUET,
    validate: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Create or replace the table and return its contents.

    Rows are first written to a staging table, where ``validate`` may reject them by raising. The
    target is only replaced afterwards, so a failed staging write leaves it unchanged.
    """
    spark = frame.sparkSession
    staging_table = Table(
        table.database, f"{table.name}_staged_{uuid.uuid4().hex[:12]}"
    )
    try:
        with _writer(frame, storage) as writer:
            writer.saveAsTable(str(staging_table))
        if validate:
            validate(spark.table(str(staging_table)))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        raise

    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if exists(spark, location := _default_table_location(spark, table)):
        # Spark cannot rename a table into a directory left by an external table or interrupted run.
        with _writer(spark.table(str(staging_table)), storage) as writer:
            writer.option("path", location).saveAsTable(str(table))
        spark.sql(f"DROP TABLE {staging_table}")
    else:
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
    return spark.table(str(table))


def replace_partitions(
    frame: DataFrame,
    table: Table,
    partition_by: str,
    storage: StorageFormat = PARQUET,
    partitions_to_clear: Iterable[date] = (),
) -> DataFrame:
    """Overwrite the partitions present in ``frame``, keep the others, and return the table.

    New files are staged and moved in on job commit, so the call is idempotent, even after an
    interrupted run. Pass partitions that no longer have any rows in ``partitions_to_clear``.
    """
    spark = frame.sparkSession
    if not spark.catalog.tableExists(str(table)):
        _create_partitioned_table(frame, table, partition_by, storage)
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
    )
    layout = metadata["provider"].lower(), metadata.get("partition_columns")
    if layout != (storage.format, [partition_by]):
        raise ValueError(
            f"{table} is not a {storage.format} table partitioned by {partition_by}."
        )

    conformed_df = conform(
        frame, spark.table(str(table)).schema, f"New rows for {table}"
    )
    with _writer(conformed_df, storage, partition_by) as writer:
        writer.option("partitionOverwriteMode", "dynamic").save(metadata["location"])
    for value in partitions_to_clear:
        with _writer(conformed_df.drop(partition_by).limit(0), storage) as empty_writer:
            empty_writer.save(f"{metadata['location']}/{partition_by}={value}")
    spark.catalog.recoverPartitions(str(table))
    return spark.table(str(table)).select(*frame.columns)


def set_property(spark: SparkSession, table: Table, name: str, value: str) -> None:
    """Set a table property. It is lost when the table is replaced."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES (:name = :value)",
        {"name": name, "value": value},
    )


def get_property(spark: SparkSession, table: Table, name: str) -> str | None:
    """Return a table property, or None if the property or the table does not exist."""
    if not spark.catalog.tableExists(str(table)):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(name)


def _default_table_location(spark: SparkSession, table: Table) -> str:
    return (
        f"{spark.catalog.getDatabase(table.database).locationUri}/{table.name.lower()}"
    )


@contextmanager
def _writer(
    frame: DataFrame, storage: StorageFormat, *partitions: str
) -> Iterator[DataFrameWriter]:
    output_df = rebalance_for_write(frame, partitions) if storage.compact else frame
    writer = output_df.write.mode("overwrite").partitionBy(*partitions)
    with full_sized_files(frame.sparkSession) if storage.compact else nullcontext():
        yield writer.format(storage.format).options(**storage.options)


def _create_partitioned_table(
    frame: DataFrame, table: Table, partition_by: str, storage: StorageFormat
) -> None:
    """Create an external table, preserving any monthly partitions already at its location."""
    spark = frame.sparkSession
    columns = ", ".join(f"`{name}` {data_type}" for name, data_type in frame.dtypes)
    options = ", ".join(
        f"'{name}' = '{value}'" for name, value in storage.options.items()
    )
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING {storage.format} "
        f"{f'OPTIONS ({options})' if options else ''} "
        f"PARTITIONED BY (`{partition_by}`) LOCATION :location",
        {"location": _default_table_location(spark, table)},
    )
