"""Readers for the raw exports and the label lookup.

Each export is read with its explicit schema, so a renamed or missing column
fails at read time instead of surfacing as NULLs downstream. Serial-date
columns keep the physical type found in the files (number or text); the
staging step decodes either.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deskpulse.sources import schemas


def source_path(source_dir: str, name: str) -> str:
    """Where an export lives by default: ``<source_dir>/<name>.parquet`` (file or folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def _read_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The declared schema, with serial columns set to the type in the files."""
    declared = schemas.RAW_SCHEMAS[name]
    serials = schemas.SERIAL_COLUMNS.get(name, ())
    if not serials:
        return declared
    # Reading the schema only touches file footers.
    physical = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    fields = []
    for field in declared.fields:
        dtype = field.dataType
        if field.name in serials:
            found = physical.get(field.name)
            if found is None:
                raise ValueError(f"{name}: column {field.name} is missing")
            if isinstance(found, T.StringType) or isinstance(found, schemas.NUMERIC_SERIAL_TYPES):
                dtype = found
            else:
                raise TypeError(f"{name}.{field.name}: serial dates must be numbers or text, got {found}")
        fields.append(T.StructField(field.name, dtype, True))
    return T.StructType(fields)


def read_source(spark: SparkSession, source_dir: str, name: str, path: str | None = None) -> DataFrame:
    """Scan one raw export with its explicit schema.

    ``source_dir`` holds one ``<name>.parquet`` file or directory per export;
    ``path`` overrides that location.
    """
    if name not in schemas.RAW_SCHEMAS:
        raise KeyError(f"unknown source {name!r}")
    path = path or source_path(source_dir, name)
    return spark.read.schema(_read_schema(spark, path, name)).parquet(path)


def read_label_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the hand-kept label lookup from a CSV file with a header row."""
    return (
        spark.read.schema(schemas.PARTNER_LABEL_MAP)
        .option("header", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


class Sources:
    """The exports and the lookup, read lazily from one directory.

    ``paths`` maps an export name to a location other than the default.
    """

    def __init__(self, spark: SparkSession, source_dir: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.paths = dict(paths or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths.get(name) or source_path(self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name, self.paths.get(name))
        return self._cache[name]
