"""Reading ERP tables with their declared schemas.

Each table is one Parquet dataset named after the table under a root folder. Reads are
lazy: nothing is scanned until a job runs, and only the columns and row groups a plan
needs are read, because filters and projections are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table registered in the session catalog, conformed to the declared schema.

    Only the declared columns are selected (so the scan reads nothing else) and each is
    cast to its declared type.
    """
    df = spark.table(f"{database}.{name}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                       for f in schema_of(name).fields])


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Read one table straight from the ERP database over JDBC.

    A numeric ``partition_column`` with bounds splits the scan into ``partitions``
    parallel range queries; the declared schema's columns are selected so extra
    database columns are never shipped.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    schema = schema_of(name)
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the ERP tables, by attribute or by name.

    Tables are Parquet datasets under ``root`` or, with ``database``, tables of the
    session catalog. Tables the source does not hold can be supplied as DataFrames, e.g.
    ``Tables(spark, root, inv_mast=df)``; supplied frames win.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self.database = database
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.database is not None:
                self._frames[name] = read_catalog_table(self.spark, self.database, name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.database, **merged)
