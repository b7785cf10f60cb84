"""Persisting result tables in place of the study's saved chart images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

SUPPORTED_FORMATS = ("parquet", "orc", "json", "csv")


def write_result_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` to the folder ``path`` in ``format`` and return the path.

    Writes run on the executors, one file per partition, and commit atomically
    per job through Spark's output committer. CSV gets a header row; array
    columns are written as JSON text there, since CSV has no array type.
    """
    if format not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {format!r}; use one of {SUPPORTED_FORMATS}")
    out = df
    if format == "csv":
        from pyspark.sql import functions as F
        from pyspark.sql.types import ArrayType, MapType, StructType

        out = df.select(*[
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f.name)
            for f in df.schema.fields
        ])
    writer = out.write.mode(mode).format(format)
    if format == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_result_table(spark, path: str, format: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_result_table`."""
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.load(path)
