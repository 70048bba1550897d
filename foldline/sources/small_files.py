"""Small tables that the Spark driver holds anyway, appended to a folder as single Parquet files.

A Spark write of a few rows costs a job. Model parameters and commit records are bounded and
already on the driver, so each append is one file, written under a temporary name and then renamed.
Readers never see half of it.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def append_rows(spark: SparkSession, folder: str, rows: list[tuple], schema: T.StructType) -> None:
    """Add ``rows`` to the Parquet table in ``folder``, as a whole or not at all."""
    fields = to_arrow_schema(schema)
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(fields), fields)]
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_arrays(columns, schema=fields), buffer)
    name = f"part-{uuid.uuid4().hex}.parquet"
    # Names that start with an underscore are invisible to readers.
    fs, temporary = file_system(spark, f"{folder}/_{name}")
    out = fs.create(temporary)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    if not fs.rename(temporary, file_system(spark, f"{folder}/{name}")[1]):
        raise OSError(f"can't add a file to {folder}")
