"""Readers for the raw tables.

Raw tables are Parquet files named ``<table>.parquet`` inside a data folder.
Queries read them with the declared schema, so no footer inference runs and
only the columns a plan uses are scanned. Loading jobs validate the stored
schema first and refuse a file that lacks a declared column or stores it with
another type.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crustflow.sources.schemas import RAW_SCHEMAS


#: Part files whose schemas are looked up at the same time.
FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_problems(stored, declared) -> list[str]:
    """Differences that make a stored schema unusable as the declared one."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    return problems


def files_to_inspect(spark: SparkSession, files: list[str], columns: Iterable[str]) -> set[str]:
    """The files that lack one of the columns or have no rows, found in one Spark job.

    Every stored column is read as BOOLEAN, which none of the raw tables has.
    Spark skips a file that stores the column with another type, and gives
    NULLs for a file that lacks it. So only files without the column are read
    further than their first page. Executors log each skipped file as a warning.
    """
    paths = [unquote(f) for f in files]
    rows = spark.read.schema("_none boolean").parquet(*paths).select("_metadata.file_path", F.lit(False).alias("lacks"))
    for name in columns:
        unread = spark.read.schema(f"`{name}` boolean").option("ignoreCorruptFiles", True).parquet(*paths)
        rows = rows.union(unread.filter(F.col(name).isNull()).select("_metadata.file_path", F.lit(True)))
    found = {unquote(r.file_path): r.lacks for r in rows.groupBy("file_path").agg(F.max("lacks").alias("lacks")).collect()}
    return {f for f in files if found.get(unquote(f), True)}


def check_files(spark: SparkSession, files: Iterable[str], table: str, extra_allowed: bool = True) -> None:
    """Raise :class:`SchemaMismatch` if any Parquet file does not hold a raw table's declared columns.

    Two Spark jobs look at all files: one merges their footers, which shows
    retyped and undeclared columns, the other finds missing columns. Files are
    looked up one by one only to name what is wrong, and where they have no
    rows. ``extra_allowed`` accepts undeclared columns.
    """
    declared, files = RAW_SCHEMAS[table], list(files)

    def differences(stored) -> list[str]:
        found = schema_problems(stored, declared)
        if not extra_allowed:
            found += [f"undeclared column {c}" for c in stored.names if c not in declared.names]
        return found

    def problems(path: str) -> list[str]:
        return [f"{path}: {p}" for p in differences(spark.read.parquet(unquote(path)).schema)]  # file names are URL-encoded

    if not files:
        return
    try:
        merged = spark.read.option("mergeSchema", True).parquet(*map(unquote, files)).schema
        agreed = not differences(merged)
    except (PySparkException, Py4JJavaError) as conflict:
        if "CANNOT_MERGE_SCHEMAS" not in str(conflict):
            raise
        agreed = False
    suspects = files_to_inspect(spark, files, declared.names) if agreed else files
    with ThreadPoolExecutor(max_workers=FOOTERS_AT_ONCE) as pool:
        wrong = [p for found in pool.map(problems, sorted(suspects)) for p in found]
    if wrong:
        raise SchemaMismatch("; ".join(wrong[:20]))


def read_raw(spark: SparkSession, data_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``validate`` every part file's schema is checked against the
    declaration first and a :class:`SchemaMismatch` is raised on a missing or
    retyped column.
    """
    declared = RAW_SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        check_files(spark, spark.read.schema(declared).parquet(path).inputFiles(), name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class RawTables:
    """Lazily opened raw tables of one data folder."""

    spark: SparkSession
    data_dir: str
    validate: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.data_dir, name, self.validate)
        return self._cache[name]

    @property
    def customer_orders(self) -> DataFrame:
        return self.table("customer_orders")

    @property
    def runner_orders(self) -> DataFrame:
        return self.table("runner_orders")

    @property
    def runners(self) -> DataFrame:
        return self.table("runners")

    @property
    def pizza_names(self) -> DataFrame:
        return self.table("pizza_names")

    @property
    def pizza_recipes(self) -> DataFrame:
        return self.table("pizza_recipes")

    @property
    def pizza_toppings(self) -> DataFrame:
        return self.table("pizza_toppings")
