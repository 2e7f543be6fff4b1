"""Generic cleaning and reshaping operators.

Each operator takes column names as parameters and works on any DataFrame.
All of them are projections, filters or generators: none shuffles, so a
chain of them runs inside one stage next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crustflow.functions.numeric import parse_number
from crustflow.functions.text import is_blank, remove_words, space_trim
from crustflow.functions.time import parse_local_timestamp

# An item of an id list that names an id: digits only, after outer spaces are removed.
DIGITS_ONLY = r"^[0-9]+\z"


def find_blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is empty or only U+0020 spaces (NULL is not blank)."""
    return df.filter(is_blank(column))


def sentinel_to_null(df: DataFrame, columns: Iterable[str], sentinel: str = "null") -> DataFrame:
    """Turn a placeholder word into NULL, ignoring letter case and outer spaces."""
    word = sentinel.lower()
    return df.withColumns(
        {
            c: F.when(F.lower(space_trim(c)) == F.lit(word), F.lit(None).cast("string")).otherwise(
                F.col(c)
            )
            for c in columns
        }
    )


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn empty or all-space text into NULL, each column on its own."""
    return df.withColumns(
        {c: F.when(is_blank(c), F.lit(None).cast("string")).otherwise(F.col(c)) for c in columns}
    )


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign several columns on rows where ``predicate`` holds.

    All new values are computed from the old row in one projection, like a
    single SQL UPDATE; a NULL predicate changes nothing.
    """
    return df.withColumns(
        {name: F.when(predicate, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def strip_units(df: DataFrame, column: str, units: Iterable[str]) -> DataFrame:
    """Remove unit words in the given order, then outer spaces."""
    return df.withColumn(column, space_trim(remove_words(F.col(column), tuple(units))))


def retype_number(df: DataFrame, column: str, type_name: str = "int", scale: int = 0) -> DataFrame:
    """Convert numeric text to a number rounded half away from zero; unreadable text gives NULL."""
    return df.withColumn(column, parse_number(F.col(column), scale).try_cast(type_name))


def retype_datetime(df: DataFrame, column: str) -> DataFrame:
    """Convert ``'yyyy-MM-dd HH:mm:ss'`` text to TIMESTAMP_NTZ; other text gives NULL."""
    return df.withColumn(column, parse_local_timestamp(F.col(column)))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping their position."""
    return df.withColumnsRenamed(dict(mapping))


def explode_ids(
    df: DataFrame, list_column: str, id_name: str = "topping_id", keep: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """One row per id in a comma list, next to the ``keep`` columns.

    Items are split at every comma and stripped of outer spaces; empty items
    and items that are not made only of digits are dropped; repeats are kept.
    A NULL or empty list gives no rows. The split is a generator followed by
    plain filters, so it runs in generated code next to the scan.
    """
    items = df.select(*keep, F.explode(F.split(F.col(list_column), ",")).alias("_item"))
    item = F.trim(F.col("_item"))
    ids = items.filter(item.rlike(DIGITS_ONLY)).select(*keep, item.try_cast("bigint").alias(id_name))
    return ids.filter(F.col(id_name).isNotNull())


def list_to_junction(
    df: DataFrame, key: str, list_column: str, id_name: str = "topping_id"
) -> DataFrame:
    """One ``(key, id)`` row per id in a comma list; NULL or empty lists give none."""
    return explode_ids(df, list_column, id_name, [key])


def list_positions(
    df: DataFrame, key: str, list_column: str, id_name: str = "topping_id"
) -> DataFrame:
    """One ``(key, pos, id)`` row per digit-only item, ``pos`` counting every item from 1."""
    exploded = df.select(
        F.col(key), F.posexplode(F.split(F.col(list_column), ",")).alias("pos0", "item")
    )
    item = F.trim(F.col("item"))
    return exploded.filter(item.rlike(DIGITS_ONLY)).select(
        F.col(key),
        (F.col("pos0") + F.lit(1)).cast("int").alias("pos"),
        item.try_cast("bigint").alias(id_name),
    ).filter(F.col(id_name).isNotNull())
