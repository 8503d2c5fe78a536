"""Large CSV files with quoted line breaks, cut into many parts."""

import csv
import random

import pytest

from cohortlens.sources.csv_lines import read_csv

DDL = "id long, note string, size int"


@pytest.fixture
def small_parts(spark):
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("pieces", [["a", "b c", "é", ",", '"'], ["a", "b c", ",", '"', "\n", "\n\n", '"\n"', ",\n", "x" * 900]])
def test_rows_match_whatever_the_parts(spark, tmp_path, small_parts, end, pieces):
    draw = random.Random(4)
    rows = [(i, "n" + "".join(draw.choices(pieces, k=draw.randint(0, 5))), draw.choice([None, i])) for i in range(400)]
    for part in range(2):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as out:
            out.write(end * part)
            csv.writer(out, lineterminator=end).writerows([["id", "note", "size"], *rows[part::2]])
    found = read_csv(spark, str(tmp_path), DDL)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[0]) == rows


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path, small_parts):
    (tmp_path / "one.csv").write_text("id,note,size\n" + '1,"two\nlines",3\n' * 500)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    found = read_csv(spark, str(tmp_path), DDL)
    assert [tuple(row) for row in found.distinct().collect()] == [(1, "two\nlines", 3)] and found.count() == 500


def test_files_without_rows(spark, tmp_path):
    (tmp_path / "none.csv").write_text("id,note,size\n")
    assert read_csv(spark, str(tmp_path), DDL).count() == 0
