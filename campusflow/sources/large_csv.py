"""Read large CSV files in pieces, although quoted fields may hold line breaks.

Whether a line break ends a record depends on the quotes before it, all the way back to
the start of the file. Each piece of a file is therefore read without knowing how it
starts: its effect is worked out for both cases, inside a quoted field and outside. The
effects of the pieces, a few bytes each, then give the real start of every piece, and a
second pass cuts the records. Only records that cross from one piece to the next are
put together in a shuffle.

Quotes count as in :func:`campusflow.sources.landed.csv_fields`. A quoted field that is never closed runs to
the end of the file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.sources.landed import csv_fields

_INSIDE = r'(?:[^"]++|"")*+'
_ENDS_OPEN = re.compile(rf'(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+)?+,)*+"{_INSIDE}\Z', re.S)
PIECE = ["path", "start"]


def ends_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, given whether one was at its start."""
    if '"' not in line:
        return inside
    return _ENDS_OPEN.match('"' + line if inside else line) is not None


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple[tuple[str, int], Iterator[str]]]:
    """The lines of each piece of a file, in order; a task reads one piece after the other."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "value"))))
    for piece, lines in groupby(rows, key=lambda row: row[:2]):
        yield piece, (line for *_, line in lines)


def _effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each piece ends if it starts outside a quoted field, and if inside."""
    for (path, start), lines in _pieces(batches):
        outside, inside = False, True
        for line in lines:
            outside, inside = ends_open(line, outside), ends_open(line, inside)
        yield pa.record_batch({"path": [path], "start": [start], "outside": [outside], "inside": [inside]})


def _starting_inside(effects: DataFrame) -> DataFrame:
    """The pieces that start inside a quoted field.

    That is what the last piece with only one possible end says, turned around by
    each later piece that swaps the two cases.
    """
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fixed, swaps = F.col("outside") == F.col("inside"), F.col("outside") & ~F.col("inside")
    counted = effects.withColumn("swaps", F.sum(swaps.cast("int")).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.last(F.when(fixed, F.struct("outside", "swaps")), ignorenulls=True).over(before)
    turned = (F.coalesce(F.last("swaps").over(before), F.lit(0)) - F.coalesce(last["swaps"], F.lit(0))) % 2 == 1
    return counted.select(*PIECE, (F.coalesce(last["outside"], F.lit(False)) != turned).alias("open")).filter("open")


def large_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The non-blank records of the CSV files at ``path``: path, start and at (which order them) and record."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"))
    effects = lines.mapInArrow(_effects, "path string, start long, outside boolean, inside boolean")
    # At most a name and a number for each piece of a file.
    opened = {(r.path, r.start) for r in _starting_inside(effects).collect()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(piece: tuple[str, int], rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
            at, part, record = zip(*rows)
            return pa.record_batch({"path": [piece[0]] * len(rows), "start": pa.array([piece[1]] * len(rows), pa.int64()), "at": pa.array(at, pa.int64()),
                                    "part": list(part), "record": list(record)})

        for piece, lines_of_piece in _pieces(batches):
            inside = piece in opened
            part, held, rows, at = "rest" if inside else "whole", [], [], 0
            for line in lines_of_piece:
                held.append(line)
                inside = ends_open(line, inside)
                if not inside:
                    rows.append((at, part, "\n".join(held)))
                    part, held, at = "whole", [], at + 1
                    if len(rows) >= 10_000:
                        yield batch(piece, rows)
                        rows = []
            if held:
                rows.append((at, "rest" if part == "rest" else "first", "\n".join(held)))
            if rows:
                yield batch(piece, rows)

    found = lines.mapInArrow(cut, "path string, start long, at long, part string, record string")
    crossing = found.filter("part <> 'whole'")
    number = F.sum((F.col("part") == "first").cast("int")).over(Window.partitionBy("path").orderBy("start", "at"))
    joined = (crossing.withColumn("number", number).groupBy("path", "number")
              .agg(F.array_sort(F.collect_list(F.struct("start", "at", "record"))).alias("parts"))
              .select("path", F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["at"].alias("at"), F.array_join("parts.record", "\n").alias("record")))
    records = found.filter("part = 'whole'").drop("part").unionByName(joined)
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).filter(F.trim("record") != "")


def large_csv_rows(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The data lines of large CSV files, each aligned to its own file's header by name.

    Gives path and the ``columns``, by default all that any header names, in order of their
    names. Values stay text; a column that a file lacks is NULL.
    """
    records = large_csv_records(spark, path)
    heads = records.groupBy("path").agg(F.min(F.struct("start", "at", "record")).alias("head"))
    names = heads.select("path", "head.start", "head.at", csv_fields(F.col("head.record")).alias("names"))
    if columns is None:
        columns = [r.name for r in names.select(F.explode("names").alias("name")).filter("name <> ''").distinct().orderBy("name").collect()]
    lines = records.join(names.withColumnsRenamed({"start": "head_start", "at": "head_at"}), "path").filter("start <> head_start or at <> head_at")
    parsed = lines.select("path", "names", csv_fields(F.col("record")).alias("fields"))

    def value(name: str):
        at = F.array_position("names", name)
        return F.when(at > 0, F.coalesce(F.get("fields", at - 1), F.lit(""))).alias(name)

    return parsed.select("path", *[value(name) for name in columns])
