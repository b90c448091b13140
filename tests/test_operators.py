import glob
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from campusflow.operators.changes import row_changes
from campusflow.operators.relational import distinct_by_key, string_agg
from campusflow.session import SHUFFLE_CLEANUP, stored


def _brute_string_agg(rows, sep=", "):
    out = {}
    for key, values in rows:
        out.setdefault(key, [])
        out[key].extend(v for v in (values or []) if v is not None)
    return {k: (sep.join(sorted(v)) if v else None) for k, v in out.items()}


def test_string_agg_matches_brute_force_with_a_hot_key(spark):
    # Made-up rows: key 1 holds most of them; lists may be NULL, empty or hold NULLs and repeats.
    rng = random.Random(7)
    names = ["Golf", "golf", "Tennis", "Ski", "Éq", None]
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rng.randint(2, 40)
        pick = rng.random()
        values = None if pick < 0.1 else [] if pick < 0.2 else [rng.choice(names) for _ in range(rng.randint(1, 3))]
        rows.append((key, values))
    rows.append((99, [None, None]))
    df = spark.createDataFrame(rows, "k long, sports array<string>")
    got = {r["k"]: r["sports"] for r in string_agg(df, ["k"], F.col("sports")).collect()}
    assert got == _brute_string_agg(rows)
    assert got[99] is None


def test_string_agg_on_plain_values(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, None)], "k long, v string")
    got = {r["k"]: r["sports"] for r in string_agg(df, ["k"], F.col("v"), "|").collect()}
    assert got == {1: "a|b|b", 2: None}


def test_distinct_by_key_keeps_one_whole_row_per_key(spark):
    # Made-up rows: one key has most of them, some keys are NULL, and copies may differ.
    rows = [(7 if i % 3 else i % 50, f"text {i}", None if i % 2 else i) for i in range(600)] + [(None, "a", 1), (None, None, None), (99, None, None)]
    df = spark.createDataFrame(rows, "k long, text string, n int").repartition(4)
    for whole_rows in (False, True):
        got = [tuple(r) for r in distinct_by_key(df, "k", whole_rows).collect()]
        assert Counter(r[0] for r in got) == Counter({r[0] for r in rows}) and set(got) <= set(rows)
        none = distinct_by_key(df.limit(0), "k", whole_rows)
        assert none.columns == df.columns and none.count() == 0


def test_row_changes_match_brute_force(spark):
    # Made-up rows with repeats and NULL keys.
    rng = random.Random(11)
    old, new = ([(rng.choice([None, *range(12)]), rng.choice("ab")) for _ in range(40)] for _ in range(2))
    before, after = Counter(old), Counter(new)
    differ = {r for r in before | after if before[r] != after[r]}
    went, came = {r[0] for r in differ if before[r] > after[r]}, {r[0] for r in differ if before[r] < after[r]}
    want = {("changed" if r[0] in went & came else "added" if before[r] < after[r] else "removed", *r, before[r], after[r]) for r in differ}
    tables = [spark.createDataFrame(rows, "k int, v string") for rows in (old, new)]
    got = [tuple(r) for r in row_changes(*tables, ["k"]).collect()]
    assert set(got) == want and len(got) == len(want) and {g[0] for g in got} == {"changed", "added", "removed"}
    assert row_changes(tables[0], tables[0], ["k"]).isEmpty()


def test_stored_rows_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffles():
        return {file for folder in folders for file in glob.glob(f"{folder}/*/shuffle_*.data")}

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = stored(spark.range(1000).repartition(4, "id"), "shuffled")
    end = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffles() - before
    assert rows.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
