"""Join helpers for keys that compare without case or trailing spaces.

Keys are normalised into plain columns before the join, so the join stays an
ordinary equi-join that Spark can plan as a broadcast or sort-merge join and
that AQE can re-plan at run time once it knows the real sizes. No side is
broadcast by hint: AQE broadcasts only what it has measured under the
threshold, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.text import code_key

SECTION_KEY = ("crs_cde", "yr_cde", "trm_cde")


def with_code_keys(df: DataFrame, cols=SECTION_KEY, prefix: str = "k_") -> DataFrame:
    """Adds ``k_<col>`` comparison keys (upper case, right-trimmed)."""
    return df.withColumns({f"{prefix}{c}": code_key(c) for c in cols})


def key_names(cols=SECTION_KEY, prefix: str = "k_") -> list[str]:
    return [f"{prefix}{c}" for c in cols]


def join_not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """``left_key NOT IN (SELECT right_key FROM right)`` with SQL's NULL rules.

    A single NULL on the right empties the result, and a NULL left key never
    qualifies when the right is non-empty. The two facts about the right side
    are read first with ``limit(1)`` probes (one flag each, never the data);
    the rest is a plain anti join that Spark plans by measured size instead of
    the forced broadcast of a null-aware anti join.
    """
    r = right.select(F.col(right_key).alias("_nk"))
    if not r.limit(1).collect():
        return left
    if r.filter(F.col("_nk").isNull()).limit(1).collect():
        return left.filter(F.lit(False))
    return left.filter(F.col(left_key).isNotNull()).join(
        r, left[left_key] == F.col("_nk"), "left_anti")
