"""Raw input files.

A data folder holds one dataset per name (``ratings``, ``tags``, ``movies``,
``links``, ``activity_topic``, ``prediction_topic``, ``user_factors``,
``item_factors``) as ``<folder>/<name>.<format>``. Schemas are declared, never
inferred, so a file with stray columns or types fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstream.schemas import INPUT_SCHEMAS, RAW_SCHEMAS


def input_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


# Datasets whose quoted text can hold line breaks; their files are read by one task each.
MULTI_LINE = {"tags", "movies"}


def read_raw_csv(spark: SparkSession, path: str, name: str, multi_line: bool | None = None) -> DataFrame:
    """Read a raw CSV file with one header row and double-quote escaping.

    Columns are taken by their names in the header; a missing one is an error.
    All stay text, surrounding spaces included. ``multi_line`` lets quoted fields
    hold line breaks and is on for ``MULTI_LINE``; other files are split across tasks.
    """
    multi_line = name in MULTI_LINE if multi_line is None else multi_line
    return (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", str(multi_line).lower()).option("mode", "PERMISSIVE")
            .csv(path).select(*RAW_SCHEMAS[name].fieldNames()))


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read dataset ``name`` of a data folder with its declared schema."""
    if fmt == "csv":
        return read_raw_csv(spark, input_path(data_dir, name, "csv"), name)
    df = spark.read.format(fmt).load(input_path(data_dir, name, fmt))
    schema = INPUT_SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
