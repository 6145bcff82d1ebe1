"""Keyed tables on Parquet.

A keyed table is a folder of loads, ``<table>/load=<label>/version=<n>/``; reading
it applies the keyed upsert, so the newest version of each key wins no matter in
which load it sits. Writing a load under an existing label adds a version, and
readers take the newest finished one. They never see a half-written load, a failed
one changes nothing, and files that another reader may be scanning stay.
``compact`` folds all loads into a new table folder.

Streams label loads with their micro-batch id. ``snapshot(n)`` writes the
resolved table as ``load=snap-<n>``; reads then take the newest snapshot and
only the numbered loads after it (plus any named loads), so a long-running
stream does not make every read scan every micro-batch ever written.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstream.operators.keyed import keep_first, keep_latest
from reelstream.session import new_work_dir
from reelstream.sources import fs


def write_table(df: DataFrame, path: str, overwrite: bool = False, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet; fail when the folder exists unless ``overwrite``."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` in the shared work area and read back.

    For tables that several later steps or rounds read: they survive a lost executor.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, folder: str, options: dict[str, str] | None = None) -> None:
    """Write ``df`` as the next version in ``folder``; readers see it once it is finished."""
    taken = [int(n.split("=")[1]) for n in fs.list_children(df.sparkSession, folder) if n.startswith("version=")]
    df.write.options(**(options or {})).parquet(os.path.join(folder, f"version={max(taken, default=0) + 1}"))


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest finished version in ``folder``: Spark writes the marker of a finished one last."""
    versions = sorted((int(n.split("=")[1]) for n in fs.list_children(spark, folder) if n.startswith("version=")), reverse=True)
    paths = (os.path.join(folder, f"version={v}") for v in versions)
    return next((p for p in paths if fs.exists(spark, os.path.join(p, "_SUCCESS"))), None)


class KeyedTable:
    """A Parquet table with a primary key and a 'latest wins' order."""

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str],
                 earliest_wins: bool = False):
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)
        self.earliest_wins = earliest_wins

    def put(self, df: DataFrame, label: str | int, in_order: bool = False) -> None:
        """Write one load; a load written again under the same label replaces it once it is finished.

        With ``in_order`` rows are written in the order of the key, with Bloom
        filters on its first column, so that looking up one value reads few pages.
        """
        rows, options = df.select(*[f.name for f in self.schema.fields]), {}
        if in_order:
            rows = rows.repartitionByRange(self.keys[0]).sortWithinPartitions(*self.keys)
            options[f"parquet.bloom.filter.enabled#{self.keys[0]}"] = "true"
        write_version(rows, os.path.join(self.path, f"load={label}"), options)

    def load_path(self, spark: SparkSession, label: str | int) -> str | None:
        """Files of one load, if it is finished."""
        return newest_version(spark, os.path.join(self.path, f"load={label}"))

    def loads(self, spark: SparkSession) -> list[str]:
        """Loads with a finished version."""
        return [n for n in fs.list_children(spark, self.path)
                if n.startswith("load=") and newest_version(spark, os.path.join(self.path, n))]

    def live_loads(self, spark: SparkSession, upto: int | None = None) -> list[str]:
        """Loads a read must scan: the newest snapshot, later numbered loads and named loads.

        With ``upto``, only snapshots older than ``upto`` and numbered loads up
        to ``upto`` count, which is what snapshot ``upto`` itself is built from.
        Named loads stay out of snapshots, so that replacing one replaces its rows.
        """
        names = self.loads(spark)
        snaps = [int(n[len("load=snap-"):]) for n in names if n.startswith("load=snap-")]
        if upto is not None:
            snaps = [x for x in snaps if x < upto]
        latest = max(snaps) if snaps else None
        keep = []
        for n in names:
            label = n[len("load="):]
            if label.startswith("snap-"):
                if int(label[len("snap-"):]) == latest:
                    keep.append(n)
            elif label.isdigit():
                after = latest is None or int(label) > latest
                if after and (upto is None or int(label) <= upto):
                    keep.append(n)
            elif upto is None:
                keep.append(n)
        return keep

    def read_raw(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """All stored versions a read needs, before the keyed upsert."""
        live = self.live_loads(spark, upto)
        if not live:
            return spark.createDataFrame([], self.schema)
        paths = [newest_version(spark, os.path.join(self.path, n)) for n in live]
        df = spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return df.select(*[f.name for f in self.schema.fields])

    def snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Write the table as of ``batch_id`` as snapshot ``batch_id``; later reads start from it.

        It is built from older snapshots and loads only, so replaying the batch
        rewrites the snapshot without reading it.
        """
        pick = keep_first if self.earliest_wins else keep_latest
        self.put(pick(self.read_raw(spark, upto=batch_id), self.keys, self.order), f"snap-{batch_id}", in_order=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table: one row per key, newest version winning."""
        pick = keep_first if self.earliest_wins else keep_latest
        return pick(self.read_raw(spark), self.keys, self.order)

    def compact(self, spark: SparkSession, new_path: str) -> "KeyedTable":
        """Fold every load into a single load of a new table folder and return it."""
        target = KeyedTable(new_path, self.schema, self.keys, self.order, self.earliest_wins)
        target.put(self.read(spark), "base", in_order=True)
        return target
