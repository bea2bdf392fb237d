"""Reading the stored and captured tables with their declared types."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollspark.schemas import TABLES


# Files whose footers are read at the same time.
FOOTER_THREADS = 32


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Fail unless ``found`` has exactly the declared names and types, in order."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{where}: columns {_shape(found)} differ from declared {_shape(declared)}")


def schema_samples(spark: SparkSession, path: str) -> list[str]:
    """One file of the Parquet table ``path`` for every schema that occurs among its files.

    Only footers are read, by many threads at once; a merged schema would hide a
    file that lacks a column.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def columns(file: str) -> str:
        footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
            conf, jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)))
        return footer.getFileMetaData().getSchema().toString()

    files = sorted(spark.read.parquet(path).inputFiles())
    with ThreadPoolExecutor(FOOTER_THREADS) as threads:
        return list({schema: file for file, schema in zip(files, threads.map(columns, files))}.values())


def check_files(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail unless every file of ``path`` has exactly the declared columns."""
    for file in schema_samples(spark, path):
        check_schema(spark.read.parquet(unquote(file)).schema, declared, file)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               check: bool = True) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema.

    With ``check`` the schema of every file is compared with the declaration
    first: a file with another type, a further column or a missing one fails the
    job. Passing the declared schema to the reader keeps column pruning and
    filter pushdown intact.
    """
    declared = TABLES[name]
    path = table_path(tables_dir, name)
    if check:
        check_files(spark, path, declared)
    return spark.read.schema(declared).parquet(path)
