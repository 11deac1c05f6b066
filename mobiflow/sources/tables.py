"""Reading input tables with declared schemas, and replacing output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mobiflow.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A stored table does not have the schema the jobs declare for it."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless names and types agree (nullability aside)."""
    if _strip_nullability(found) != _strip_nullability(declared):
        raise SchemaMismatch(
            f"table {name}: stored schema {found.simpleString()} differs from declared {declared.simpleString()}")


def read_table(spark: SparkSession, data_dir: str, name: str, verify: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Tables with a declared schema are read with it (no inference). With
    ``verify`` the stored footer schema is compared first, so that a file of
    another shape fails loudly instead of being silently cast.
    """
    path = table_path(data_dir, name)
    declared = DECLARED.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier version, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
