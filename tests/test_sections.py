"""Flattening of census report grids on hand-made grids."""

import random
import re

from regiostat.operators.sections import flatten_sections, section_rows
from regiostat.plans.checks import census_block_totals
from regiostat.plans.model import build_population
from regiostat.sources.schemas import CENSUS_GRID

# Two invented report files; c0 is NULL throughout.
GRID = [
    ("a.xlsx", 1, None, "Cuadro 1", None, None, None),
    ("a.xlsx", 2, None, "AREA # 00101", "Alfa", None, None),
    ("a.xlsx", 3, None, "Edad", "Casos", "%", "Acumulado %"),
    ("a.xlsx", 4, None, "0", "10", "25,0", "25,0"),
    ("a.xlsx", 5, None, "1", "30", "75.0", "100"),
    ("a.xlsx", 6, None, "Total", "40", "100", "100"),
    ("a.xlsx", 7, "nan", "", "NaN", None, ""),
    ("a.xlsx", 8, None, "RESUMEN # 00102", "Beta", None, None),
    ("a.xlsx", 9, None, "-1", "5", "1", "1"),
    ("a.xlsx", 10, None, "7", "5", "100", "100"),
    ("a.xlsx", 11, None, "RESUMEN", None, None, None),
    ("a.xlsx", 12, None, "0", "45", "100", "100"),
    ("a.xlsx", 13, None, "AREA # 00103", "Gamma", None, None),
    ("a.xlsx", 14, None, "1", "1", "1", "1"),
    # A second file: rows before any header, an unreadable code, thousands dots.
    ("b.xlsx", 1, None, "3", "9", "1", "1"),
    ("b.xlsx", 5, None, "AREA # 86999", "Delta", None, None),
    ("b.xlsx", 6, None, "2", "1.234", "1.2.3", "4"),
    ("b.xlsx", 20, None, "AREA # x9", "Bad", None, None),
    ("b.xlsx", 21, None, "4", "8", "2", "2"),
    ("b.xlsx", 30, None, "resumen", None, None, None),
    ("b.xlsx", 31, None, "5", "2", "2", "2"),
]


def flat(spark, rows=GRID):
    grid = spark.createDataFrame(rows, CENSUS_GRID).repartition(5)
    return {(r.file, r.row_no): tuple(r)[2:] for r in flatten_sections(grid).collect()}


def test_rules_take_the_first_that_fits(spark):
    got = flat(spark)
    assert got[("a.xlsx", 4)] == (101, "Alfa", 0, 10, 25.0, 25.0)
    assert got[("a.xlsx", 5)] == (101, "Alfa", 1, 30, 75.0, 100.0)
    assert got[("a.xlsx", 10)] == (102, "Beta", 7, 5, 100.0, 100.0)
    assert {k for k in got if k[0] == "a.xlsx"} == {("a.xlsx", 4), ("a.xlsx", 5), ("a.xlsx", 10)}


def test_state_never_crosses_files(spark):
    got = flat(spark)
    assert got[("b.xlsx", 1)] == (None, None, 3, 9, 1.0, 1.0)
    assert got[("b.xlsx", 6)] == (86999, "Delta", 2, None, None, 4.0)
    assert got[("b.xlsx", 21)] == (None, "Bad", 4, 8, 2.0, 2.0)
    assert got[("b.xlsx", 31)] == (None, "Bad", 5, 2, 2.0, 2.0)


def test_result_does_not_depend_on_partitioning(spark):
    grid = spark.createDataFrame(GRID, CENSUS_GRID)
    one = sorted(map(tuple, flatten_sections(grid.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, flatten_sections(grid.repartition(7, "row_no")).collect()), key=repr)
    assert one == many


def test_result_does_not_depend_on_chunk_size(spark):
    # Small chunks put headers, data rows and the end marker in different
    # chunks, so the header and the end must be carried across chunk borders.
    grid = spark.createDataFrame(GRID, CENSUS_GRID).repartition(3)
    whole = sorted(map(tuple, flatten_sections(grid).collect()), key=repr)
    assert len(whole) == 7
    for chunk_rows in (1, 2, 3, 4, 7):
        chunked = sorted(map(tuple, flatten_sections(grid, chunk_rows=chunk_rows).collect()), key=repr)
        assert chunked == whole, chunk_rows


def test_population_remaps_retired_codes(spark):
    grid = spark.createDataFrame(GRID, CENSUS_GRID)
    rows = {tuple(r) for r in build_population(grid).collect()}
    assert (86001, 2, None) in rows
    assert (101, 0, 10) in rows
    assert all(r[0] != 86999 for r in rows)


def sequential_flatten(rows):
    """The rules applied row by row, one file at a time: what every chunking must reproduce."""

    def missing(v):
        return v is None or v in ("", "nan", "NaN")

    def numeric(v):
        return not missing(v) and re.fullmatch(r"[0-9.,]*[0-9][0-9.,]*", v) is not None

    def code(c1):
        part = c1.split("#")[1].strip()
        return int(part) if part.isdigit() else None

    out = {}
    for file in sorted({r[0] for r in rows}):
        header = (None, None)
        for _, row_no, *cells in sorted(r for r in rows if r[0] == file):
            c1 = None if missing(cells[1]) else cells[1]
            if c1 is not None and "#" in c1:
                header = (code(c1), None if missing(cells[2]) else cells[2])
            elif c1 is not None and "RESUMEN" in c1:
                break
            elif all(missing(c) for c in cells):
                continue
            elif all(numeric(c) for c in cells[1:]):
                out[(file, row_no)] = header
    return out


def random_grid(rng, files=3, rows_per_file=40):
    # Made-up report rows: headers with good and bad codes, captions, totals,
    # blanks, end markers, and gaps in the row numbers.
    kinds = ["data"] * 6 + ["header", "bad_header", "caption", "total", "open", "blank"]
    rows = []
    for f in range(files):
        row_no = rng.randrange(0, 3)
        for _ in range(rows_per_file):
            row_no += rng.choice((1, 1, 1, 2, 5))
            kind = rng.choice(kinds) if rng.random() < 0.97 else "end"
            if kind == "data":
                people = f"{rng.randrange(1000)}" if rng.random() < 0.9 else "1.234"
                cells = (None, str(rng.randrange(100)), people, "1,5", "2.0")
            elif kind == "open":
                cells = (None, "100 y más", str(rng.randrange(50)), "0,00", "100,00")
            elif kind == "header":
                cells = (None, f"AREA # {rng.randrange(1, 99999):05d}", f"Name{rng.randrange(50)}", None, None)
            elif kind == "bad_header":
                cells = (None, "AREA # x", "Unreadable", None, None)
            elif kind == "caption":
                cells = (None, "Edad", "Casos", "%", "Acumulado %")
            elif kind == "total":
                cells = (None, "Total", "10", "100", "100")
            elif kind == "blank":
                cells = ("nan", "", "NaN", None, "")
            else:
                cells = (None, "RESUMEN", None, None, None)
            rows.append((f"f{f}.xlsx", row_no, *cells))
    rng.shuffle(rows)
    return rows


def test_random_grids_match_the_sequential_rules(spark):
    rng = random.Random(20240611)
    for _ in range(3):
        rows = random_grid(rng)
        expected = sequential_flatten(rows)
        grid = spark.createDataFrame(rows, CENSUS_GRID).repartition(4)
        for chunk_rows in (rng.randrange(1, 8), rng.randrange(8, 64)):
            got = {
                (r.file, r.row_no): (r.department_id, r.department)
                for r in flatten_sections(grid, chunk_rows=chunk_rows).collect()
            }
            assert got == expected, chunk_rows


def sequential_block_totals(rows):
    """Per block, the figures of the census total check, computed line by line."""

    def missing(v):
        return v is None or v in ("", "nan", "NaN")

    def numeric(v):
        return not missing(v) and re.fullmatch(r"[0-9.,]*[0-9][0-9.,]*", v) is not None

    def add(total, n):
        return total if n is None else (total or 0) + n

    out = {}
    for file in sorted({r[0] for r in rows}):
        block = (None, None, None)
        for _, row_no, *raw in sorted(r for r in rows if r[0] == file):
            cells = [None if missing(v) else v for v in raw]
            c1 = cells[1]
            if c1 is not None and "#" in c1:
                part = c1.split("#")[1].strip()
                block = (row_no, int(part) if part.isdigit() else None, cells[2])
                out.setdefault((file, *block), [0, None, 0, None, None])
                continue
            if c1 is not None and "RESUMEN" in c1:
                break
            acc = out.setdefault((file, *block), [0, None, 0, None, None])
            data = all(numeric(v) for v in cells[1:])
            people = int(cells[2]) if cells[2] is not None and cells[2].isdigit() else None
            if data:
                acc[0] += 1
                acc[1] = add(acc[1], people)
                acc[2] += people is None
            elif c1 is not None and c1.endswith("y más"):
                acc[3] = add(acc[3], people)
            if c1 == "Total":
                acc[4] = add(acc[4], people)
    return {k: tuple(v) for k, v in out.items()}


def test_block_totals_match_the_sequential_rules(spark):
    rng = random.Random(7)
    for _ in range(2):
        rows = random_grid(rng)
        grid = spark.createDataFrame(rows, CENSUS_GRID).repartition(4)
        got = {
            (r.file, r.header_row_no, r.department_id, r.department): (
                r.age_lines,
                r.age_people,
                r.unparsed_people,
                r.open_age_people,
                r.printed_total,
            )
            for r in census_block_totals(grid).collect()
        }
        expected = sequential_block_totals(rows)
        assert any(v[2] for v in expected.values()) and any(v[3] is not None for v in expected.values())
        assert got == expected


def test_block_totals_on_the_hand_made_grid(spark):
    grid = spark.createDataFrame(GRID, CENSUS_GRID)
    got = {(r.file, r.header_row_no): tuple(r)[4:] for r in census_block_totals(grid).collect()}
    assert got[("a.xlsx", 2)] == (2, 40, 0, None, 40)
    assert got[("b.xlsx", None)] == (1, 9, 0, None, None)
    assert got[("b.xlsx", 5)] == (1, None, 1, None, None)


def test_a_header_without_rows_is_a_block_of_its_own(spark):
    rows = [(1, "AREA # 1", "Alfa"), (2, "AREA # 2", "Beta"), (3, "1", "5"), (4, "AREA # 3", "Gamma"), (5, "RESUMEN", None), (6, "AREA # 4", "Delta")]
    grid = spark.createDataFrame([("f", n, None, c1, c2, "1", "1") for n, c1, c2 in rows], CENSUS_GRID)
    got = {r.department_id: (r.age_lines, r.age_people) for r in census_block_totals(grid).collect()}
    assert got == {1: (0, None), 2: (1, 5), 3: (0, None)}


def test_section_rows_do_not_depend_on_chunk_size(spark):
    rng = random.Random(99)
    rows = random_grid(rng, files=2, rows_per_file=30)
    grid = spark.createDataFrame(rows, CENSUS_GRID).repartition(3)
    whole = sorted(map(tuple, section_rows(grid).collect()), key=repr)
    assert any(r[2] is not None for r in whole)
    for chunk_rows in (1, 3, 5):
        assert sorted(map(tuple, section_rows(grid, chunk_rows=chunk_rows).collect()), key=repr) == whole, chunk_rows
