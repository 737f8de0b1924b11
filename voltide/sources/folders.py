"""Parquet folders whose files differ in their columns' types.

Spark reads all files of a table under one schema, so one file with floating-point volumes among files with
whole numbers stops a scan.  The footers tell what each file holds; files of equal types are then read together.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.functions.clock import since_epoch

# Footers read at a time.
READERS = 16
FIELD = re.compile(r"^  (?:optional|required) (\w+)(?:\(\d+\))? (.+?)(?: \((.+)\))?(?: = \d+)?;$", re.M)
PHYSICAL = {"boolean": "boolean", "int32": "int", "int64": "bigint", "int96": "timestamp", "float": "float", "double": "double", "binary": "string"}


def parquet_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a table, those in subfolders included."""
    listed = spark.read.schema("_ string").option("recursiveFileLookup", "true").parquet(path).inputFiles()
    return sorted(unquote(f) for f in listed)


def spark_type(physical: str, logical: str | None) -> str:
    """The type under which Spark reads a column; ``nanos`` and ``nanos_instant`` need a conversion as well."""
    if logical and logical.startswith("TIMESTAMP"):
        instant = logical.endswith("true)")
        if "NANOS" in logical:
            return "nanos_instant" if instant else "nanos"
        return "timestamp" if instant else "timestamp_ntz"
    if logical == "DATE":
        return "date"
    if logical and logical.startswith("DECIMAL"):
        return logical.lower()
    return PHYSICAL[physical]


def file_types(spark: SparkSession, path: str, columns: Collection[str]) -> tuple[tuple[str, str], ...]:
    """Name and type of each of ``columns`` that the file's footer lists."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    source = parquet.util.HadoopInputFile.fromPath(spark._jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration())
    reader = parquet.ParquetFileReader.open(source)
    try:
        fields = FIELD.findall(reader.getFileMetaData().getSchema().toString())
    finally:
        reader.close()
    return tuple((name, spark_type(physical, logical or None)) for physical, name, logical in fields if name in columns)


def read_by_types(spark: SparkSession, path: str, columns: Collection[str]) -> list[DataFrame]:
    """``columns`` of the table at ``path``, as one DataFrame for each combination of types among its files.

    Nanosecond times, which Spark has no type for, are cut to microseconds.
    """
    files = parquet_files(spark, path)
    if len(files) <= 1 and files == [unquote(f) for f in spark.read.schema("_ string").parquet(path).inputFiles()]:
        groups = {file_types(spark, f, columns): [path] for f in files}
        reader = spark.read
    else:
        groups = defaultdict(list)
        with ThreadPoolExecutor(READERS) as pool:
            for file, types in zip(files, pool.map(lambda f: file_types(spark, f, columns), files), strict=True):
                groups[types].append(file)
        reader = spark.read.option("basePath", path)
    tables = []
    for types, members in groups.items():
        schema = ", ".join(f"`{name}` {'bigint' if kind.startswith('nanos') else kind}" for name, kind in types)
        table = reader.schema(schema).parquet(*members)
        for name, kind in types:
            if kind.startswith("nanos"):
                micros = F.floor((F.col(name) - F.pmod(F.col(name), F.lit(1000))).cast("decimal(20,0)") / 1000).cast("bigint")
                table = table.withColumn(name, F.timestamp_micros(micros) if kind == "nanos_instant" else since_epoch(micros))
        tables.append(table)
    return tables
