"""Large CSV files read in few and in many pieces, against Python's reader."""

import csv
import random
from collections import Counter

import pytest

from campusflow.sources.large_csv import large_csv_records, large_csv_rows

PIECE = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def pieces(spark):
    before = spark.conf.get(PIECE)
    yield lambda size: spark.conf.set(PIECE, str(size))
    spark.conf.set(PIECE, before)


def test_pieces_change_nothing(spark, tmp_path, pieces):
    # Made-up notes with quotes, commas and line breaks in any place, some longer than a piece.
    draw, want = random.Random(2), Counter()
    for number in range(3):
        path = tmp_path / f"notes {number}.csv"
        with path.open("w", newline="") as out:
            out.write("id,note\r\n" if number else "note,id\n")
            for i in range(400):
                text = "".join(draw.choices(["word", " ", '"', ",", "\n", "\r\n", '""'], k=draw.choice([1, 5, 30, 900])))
                loose = draw.choice(['5" pipe', 'a"b"c', "plain", '"shut" and on', ""])
                quoted = '"' + text.replace('"', '""') + '"'
                note = draw.choice([quoted, quoted, loose])
                out.write((f"{i},{note}" if number else f"{note},{i}") + draw.choice(["\n", "\r\n"]))
        with path.open(newline="") as file:
            want.update((r["id"], r["note"]) for r in csv.DictReader(file))
    for size in (1 << 27, 20_000, 700):
        pieces(size)
        rows = large_csv_rows(spark, str(tmp_path))
        assert rows.columns == ["path", "id", "note"]
        assert Counter((r.id, r.note) for r in rows.collect()) == want, size
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50


def test_odd_files(spark, tmp_path, pieces):
    for name, text in {"empty.csv": "", "blank.csv": "\n\r\n\n", "head.csv": "a,b\n", "open.csv": 'a\n"never shut\nat all\n1,2', "short.csv": "b,a,c\n1\n"}.items():
        (tmp_path / name).write_text(text, newline="")
    for size in (1 << 27, 5):
        pieces(size)
        assert sorted((r.a or "", r.b or "") for r in large_csv_rows(spark, str(tmp_path), ["a", "b"]).collect()) == [("", "1"), ("never shut\nat all\n1,2", "")]
        assert large_csv_records(spark, str(tmp_path / "blank.csv")).count() == 0
