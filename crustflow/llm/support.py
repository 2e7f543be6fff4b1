"""Helpers shared by the text operators: readers, scratch tables and safe column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.session import checkpoint_root
from crustflow.sources.tables import table_path

#: A word is a run of anything but space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fresh(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def column(df: DataFrame, name: str) -> Column:
    """A column by its literal name, dots and back-ticks included."""
    return df["`" + name.replace("`", "``") + "`"]


def packed(df: DataFrame, *needed: str) -> DataFrame:
    """The columns ``needed``, and ``row`` with all columns of ``df``, so that no other name can clash with new ones.

    Selecting ``row.*`` gives the columns back as they were.
    """
    return df.select(*needed, F.struct(*[column(df, c) for c in df.columns]).alias("row"))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


class Scratch:
    """Intermediate Parquet tables of one run, in a new folder of the shared checkpoint storage.

    Stored tables cut lineage: a lost executor costs a reread, not the work
    that led to the table. Frames that an operator returns may still read
    them, so the folder is left to whoever cleans the checkpoint storage;
    ``drop`` removes a table that this run wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name in self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
