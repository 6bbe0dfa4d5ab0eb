"""Published files given as rows of bytes, and CSV files read in pieces."""

import csv
import io
import os
import random

import pytest

from regiostat.plans import queries
from regiostat.sources.csv_files import csv_scan_preamble
from regiostat.sources.published import read_registry_contents
from regiostat.sources.records import content_lines, csv_records
from regiostat.sources.registry import labelled_records
from regiostat.sources.schemas import MODEL_SCHEMAS

COLUMNS = [("Id", "id"), ("Name", "name"), ("Note", "note"), ("None", "none")]


def file_rows(spark, *contents):
    return spark.createDataFrame([(f"f{i}", content) for i, content in enumerate(contents)], "file string, content binary")


def test_records_keep_line_breaks_and_count_them(spark):
    # Odd on purpose: an open quote in the preamble, lone carriage returns, quotes inside plain fields
    text = 'a\r\n"b\nId,Name,Id,Note\r\n1,"x ""y"", z\r\nmore",2,\r\n\r\n 01 ,,3,"q"\n5" tall,a\rb,"",6"\nlast,n'
    got = labelled_records(csv_records(content_lines(file_rows(spark, text.encode(), b"", None)), 2), COLUMNS, 2)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (4, "1", 'x "y", z\r\nmore', None, None),
        (7, " 01 ", None, "q", None),
        (8, '5" tall', "a\rb", '6"', None),
        (9, "last", "n", None, None),
    ]


def made_up_csv(seed, rows):
    """A CSV text whose fields hold quotes, commas and line breaks, with the line each record starts on."""
    rng = random.Random(seed)
    out, expected = io.StringIO(), []
    out.write("only a title\nId,Name,Note,None\n")
    for i in range(rows):
        name, note = ("".join(rng.choices(['"', ",", "\n", "\r\n", "a", "é", " "], [2, 2, 2, 1, 9, 2, 2], k=rng.randint(0, 12))) for _ in range(2))
        expected.append((out.getvalue().count("\n") + 1, str(i), name or None, note or None, None))
        csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"])).writerow([i, name, note, ""])
    return out.getvalue().encode(), expected


@pytest.mark.parametrize("piece_bytes, chunk_lines", [(1, 1), (50, 7), (10**6, 10**6)])
def test_no_way_to_cut_a_file_changes_its_records(spark, piece_bytes, chunk_lines):
    (first, rows), (second, others) = made_up_csv(1, 150), made_up_csv(2, 90)
    lines = content_lines(file_rows(spark, first, second), piece_bytes)
    got = labelled_records(csv_records(lines, 1, chunk_lines), COLUMNS, 1).collect()
    assert sorted(tuple(r)[1:] for r in got if r.file == "f0") == rows
    assert sorted(tuple(r)[1:] for r in got if r.file == "f1") == others


def test_one_large_file_is_parsed_by_many_tasks(spark, scratch_dir):
    content, rows = made_up_csv(3, 3000)
    folder = os.path.join(scratch_dir, "cut")
    os.makedirs(folder)
    with open(os.path.join(folder, "large.csv"), "wb") as file:
        file.write(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        got = csv_scan_preamble(spark, folder, 1, MODEL_SCHEMAS["level"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == sorted((int(row[1]), row[2], row[3]) for row in rows)


def test_files_of_other_kinds_and_without_content_are_left_out(spark):
    content = ("x\n" * 6 + "Cueanexo,Primario,Primario\n07,X,\n07,X,\n").encode()
    files = spark.createDataFrame([("a", "schools", content), ("b", "jobs", content), ("c", "schools", None)], "file string, kind string, content binary")
    got = read_registry_contents(files).collect()
    assert sorted((r.file, r.line_no, r.school_id, r.level_3, r.level_1) for r in got) == [("a", 8, "07", "X", None), ("a", 9, "07", "X", None)]


def test_report_over_the_published_files(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    census = queries.census_workbooks(spark, root)
    assert census.where("people IS NULL OR department_id IS NULL").count() < 0.05 * census.count()
    assert census.groupBy("file", "row_no").count().where("count > 1").isEmpty()
    rates = queries.source_files_report(spark, root).collect()
    assert sum(r.schools or 0 for r in rates) > 0 and sum(r.jobs or 0 for r in rates) > 0
    assert [r.schools or 0 for r in rates] == sorted((r.schools or 0 for r in rates), reverse=True)
