"""Aggregates, windows, ordering and unions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def distinct_by_key(df: DataFrame, key: str, whole_rows: bool = False) -> DataFrame:
    """One row per key where rows with equal keys are known copies.

    Grouping on the key alone (instead of hashing every column) lets each task
    drop its local copies before the shuffle.

    With ``whole_rows``, for results that keep all columns, copies are numbered
    instead. Tasks still drop their local copies first, but rows are shuffled as
    they are, whereas grouping adds a flag beside every column. Leave it out where
    a join on the key follows: Spark moves that join ahead of a grouping only.
    """
    if not whole_rows:
        return df.dropDuplicates([key])
    copies = Window.partitionBy(key).orderBy(key)  # numbering needs an order; any copy may come first
    return df.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")


def string_agg(df: DataFrame, keys: list[str], values: Column, sep: str = ", ") -> DataFrame:
    """Sorted list of non-NULL values per key joined by ``sep``; NULL when none.

    Duplicates are kept. ``values`` may be an array column, flattened first.
    Values are first counted per (key, value), which Spark pre-aggregates in
    each task before the shuffle; the list then gathered for one key holds each
    distinct value once with its count, however many rows the key has.
    """
    is_array = isinstance(df.select(values.alias("_v")).schema["_v"].dataType, ArrayType)
    value = F.explode_outer(values) if is_array else values
    counted = (df.select(*keys, value.alias("_v"))
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")))
    pairs = (counted.groupBy(*keys)
             .agg(F.array_sort(F.collect_list(F.when(F.col("_v").isNotNull(), F.struct("_v", "_n"))))
                  .alias("_p")))
    items = F.flatten(F.transform("_p", lambda p: F.array_repeat(p["_v"], p["_n"].cast("int"))))
    return pairs.select(*keys, F.when(F.size("_p") > 0, F.array_join(items, sep)).alias("sports"))


def partition_count(df: DataFrame, col: Column, name: str) -> DataFrame:
    """Group size beside each row; a NULL group counts 0.

    Done as an aggregate joined back rather than a window, so NULL keys (most
    of the rows in practice) never pile up in one window partition: they skip
    the aggregate entirely.
    """
    counts = (df.filter(col.isNotNull()).groupBy(col.alias("_pc_key"))
              .agg(F.count(F.lit(1)).alias(name)))
    joined = df.join(counts, col == F.col("_pc_key"), "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(0))).drop("_pc_key")


def page_slice(df: DataFrame, order: list, offset: int, limit: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of the ordering."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(limit)


def page_after(df: DataFrame, key: str, after, limit: int) -> DataFrame:
    """The first ``limit`` rows by ``key`` among keys greater than ``after`` (from the start when None).

    Keyset paging: each task keeps only its ``limit`` smallest keys, so a page
    costs the same however deep it is, whereas an offset carries every skipped
    row to the final task. ``key`` must be unique.
    """
    rows = df if after is None else df.filter(F.col(key) > F.lit(after))
    return rows.orderBy(F.col(key)).limit(limit)


def outcome_counts(results: DataFrame, kind: str, outcome: str) -> DataFrame:
    """Attempted, succeeded, duplicate and failed counts per kind."""
    o = F.col(outcome)
    return results.groupBy(F.col(kind).alias("kind")).agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(o == "ok").alias("succeeded"),
        F.count_if(o == "duplicate").alias("duplicates"),
        F.count_if(o == "failed").alias("failed"))


def top_k(df: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the ordering, numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own k best and only k rows per task reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_name, F.row_number().over(w))
