"""Writers for extracts, dated exports and request tables.

CSV output follows the conventions of the systems that receive it: a header
line, CRLF line ends, quotes doubled rather than backslash-escaped, empty
strings written empty, and no trimming of surrounding spaces. A job writes
into a folder it names itself; it never overwrites or deletes a folder that
it did not create in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "lineSep": "\r\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


def csv_sink(df: DataFrame, path: str, order_by: list | None = None,
             headers: dict | None = None) -> str:
    """Write ``df`` as CSV parts under ``path`` (which must not exist yet).

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the full ordering without funnelling the
    extract through one task. ``headers`` relabels columns for the receiving
    system (names may contain spaces). An empty result still gets a header.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if headers:
        out = out.select(*[F.col(c).alias(headers.get(c, c)) for c in out.columns])
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_output(spark, path: str) -> DataFrame:
    """Read back a folder written by :func:`csv_sink`, all columns as text."""
    return (spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"})
            .option("multiLine", "true").csv(path))


def request_outbox(requests: DataFrame, method: str, key_cols: list[str]) -> DataFrame:
    """Requests as rows, each with a stable key so a resend can be deduplicated.

    The key is a hash of the method, the kind and the target and body columns;
    no request is sent from a task, so task retries have no side effects.
    """
    parts = [F.lit(method)] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key_cols]
    return requests.withColumn("method", F.lit(method)).withColumn(
        "request_key", F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 16))


def write_outbox(requests: DataFrame, path: str) -> str:
    """Store a request table under ``path`` (which must not exist yet) for a sender to work through."""
    requests.write.mode("errorifexists").parquet(path)
    return path
