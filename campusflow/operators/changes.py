"""Table changes on immutable Parquet tables.

Plain Parquet has no UPDATE or MERGE, so a change returns the table's next
version as a DataFrame, and :func:`write_next_version` stores it beside the
earlier versions instead of overwriting the files a plan may still be
reading. Previews list exactly the rows a change would touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table with ``rows`` appended (columns aligned by name)."""
    return table.unionByName(rows.select(*table.columns))


def update_where(table: DataFrame, cond: Column, assignments: dict) -> DataFrame:
    """Set columns on rows matching ``cond`` (NULL cond counts as no match)."""
    hit = F.coalesce(cond, F.lit(False))
    changed = {c: F.when(hit, v if isinstance(v, Column) else F.lit(v).cast(table.schema[c].dataType))
               .otherwise(F.col(c)) for c, v in assignments.items()}
    return table.withColumns(changed).select(*table.columns)


def change_preview(table: DataFrame, cond: Column, assignments: dict, keep: list[str]) -> DataFrame:
    """Rows an :func:`update_where` would change, with old and new values.

    Rows whose values would stay the same are left out.
    """
    hit = F.coalesce(cond, F.lit(False))
    cols = [*[F.col(k) for k in keep]]
    differs = None
    for c, v in assignments.items():
        new = v if isinstance(v, Column) else F.lit(v).cast(table.schema[c].dataType)
        cols += [F.col(c).alias(f"old_{c}"), new.alias(f"new_{c}")]
        d = ~F.col(c).eqNullSafe(new)
        differs = d if differs is None else differs | d
    return table.filter(hit & differs).select(*cols)


def count_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that two tables with the same columns hold a different number of times.

    Each such row comes once, with ``old_count`` and ``new_count``. Both tables are counted
    in one grouping, so they are shuffled once and copies are counted before that.
    """
    both = (old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new"))
            .unionByName(new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    return (both.groupBy(*old.columns).agg(F.sum("_old").alias("old_count"), F.sum("_new").alias("new_count"))
            .filter("old_count <> new_count"))


def row_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """What happened to the rows of a table between two of its versions.

    ``change`` is ``changed`` if the ``key`` has both rows that went and rows that came; these
    are listed as they were and as they are. Otherwise it is ``added`` or ``removed``. NULL keys
    equal each other. The columns follow, then ``old_count`` and ``new_count``.
    """
    rows = count_differences(old, new)
    came = F.col("new_count") > F.col("old_count")
    keys = rows.groupBy(*key).agg(F.bool_or(came).alias("_came"), F.bool_or(~came).alias("_went")).filter("_came AND _went")
    mixed = keys.select(*[F.col(k).alias(f"_{k}") for k in key], F.lit(True).alias("_mixed"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    change = F.when(F.col("_mixed"), "changed").when(came, "added").otherwise("removed")
    return rows.join(mixed, same_key, "left").select(change.alias("change"), *rows.columns)


# ------------------------------------------------------------ versioned tables

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_versions(spark: SparkSession, table_root: str, committed: bool = True) -> list[int]:
    """Versions (folders ``v=N``) ascending; by default only those with a ``_SUCCESS`` marker."""
    p, fs = _fs(spark, table_root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    versions = table_versions(spark, table_root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(f"{table_root.rstrip('/')}/v={versions[-1]}")


def write_next_version(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Write ``df`` as the next version; earlier versions stay readable and untouched.

    The number follows every existing folder, committed or not, so the folder
    of a write that crashed is skipped rather than overwritten.
    """
    versions = table_versions(spark, table_root, committed=False)
    path = f"{table_root.rstrip('/')}/v={(versions[-1] + 1) if versions else 0}"
    df.write.mode("errorifexists").parquet(path)
    return path
