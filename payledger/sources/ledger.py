"""Read input tables from Parquet files or a SQL database, enforcing their declared schemas."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from payledger.session import apply_runtime_defaults
from payledger.sources.schemas import SCHEMAS, get_key_column


class MissingColumns(ValueError):
    """A source table is missing columns declared in its schema."""


class Source(ABC):
    """Access to input tables by name: `source["voucher"]` has exactly the declared schema."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = apply_runtime_defaults(spark)

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table, SCHEMAS[table])

    @abstractmethod
    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, raising `MissingColumns` if any column in `schema` is missing."""

    def spread(self, table: str) -> DataFrame:
        """Read a table for expensive per-row work, partitioned to use all cores even if small."""
        return self[table]


class FolderSource(Source):
    """Tables stored as `<folder>/<table>.parquet`, each a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self._stored: dict[str, StructType] = {}

    def read(self, table: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        # Validate the file schema first: with an explicit schema, missing columns are read as null.
        if table not in self._stored:
            self._stored[table] = self.spark.read.parquet(path).schema
        _require_columns(table, _field_paths(schema), _field_paths(self._stored[table]))
        return self.spark.read.schema(schema).parquet(path)

    def spread(self, table: str) -> DataFrame:
        df = self[table]
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            df.rdd.getNumPartitions() <= parallelism
            and len(df.inputFiles()) < parallelism
        )
        return df.repartition(parallelism, get_key_column(table)) if is_small else df


class DatabaseSource(Source):
    """Tables or views read over JDBC, split by key range into `connections` partitions.

    `options` are Spark JDBC options. `relations` maps table names to their database names where they
    differ. Nested columns are expected as JSON strings; for a ledger in flat tables, see `flat`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        relations: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> None:
        super().__init__(spark)
        defaults = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
        self._options = {**defaults, **(options or {}), "url": url}
        self._relations = relations or {}
        self._connections = connections

    def read(self, table: str, schema: StructType) -> DataFrame:
        relation = self._relations.get(table, table)
        key = schema.names[0]
        bounds_query = (
            f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {relation}"
        )
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        df = self._load(
            dbtable=relation,
            partitionColumn=key,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self._connections,
        )
        return conform_to_schema(table, df, schema)

    def _load(self, **options: str | int) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**{**self._options, **options})
            .load()
        )


def conform_to_schema(
    table: str, df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Select a table's declared columns from `df` and cast them to their declared types."""
    schema = schema or SCHEMAS[table]
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    _require_columns(table, schema.names, source_types)
    return df.select(
        *(_cast_column(field, source_types[field.name]) for field in schema)
    )


def _cast_column(field: StructField, source_type: DataType) -> Column:
    if isinstance(field.dataType, ArrayType | StructType) and isinstance(
        source_type, StringType
    ):
        return from_json(field.name, field.dataType, {"mode": "FAILFAST"}).alias(
            field.name
        )
    return col(field.name).cast(field.dataType).alias(field.name)


def _field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield all column names and the dotted paths of their nested fields, in lowercase."""
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name.lower()
            yield from _field_paths(field.dataType, f"{prefix}{field.name.lower()}.")


def _require_columns(
    table: str, expected: Iterable[str], actual: Iterable[str]
) -> None:
    actual = set(actual)
    missing = [name for name in expected if name not in actual]
    if missing:
        raise MissingColumns(f"{table} lacks {', '.join(missing)}")
