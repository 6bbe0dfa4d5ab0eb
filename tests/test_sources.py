"""Readers and the CSV sink, on files written by the tests to a fresh folder."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from regiostat.operators.sections import flatten_sections
from regiostat.plans.model import Model
from regiostat.sources.csv_files import csv_scan, csv_scan_preamble, csv_sink, text_lines
from regiostat.sources.registry import csv_fields, parse_registry
from regiostat.sources.schemas import MODEL_SCHEMAS, REGISTRY_LINES
from regiostat.sources.workbook import workbook_scan
from regiostat.plans.suite import export_model


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"regiostat-{prefix}-")


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def write_workbook(path, rows, shared):
    """A minimal workbook: rows are (row_no, [(ref, type, value)]) cells."""
    sheet_rows = []
    for row_no, cells in rows:
        parts = []
        for ref, kind, value in cells:
            if kind == "inlineStr":
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            elif kind == "n":
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                parts.append(f'<c r="{ref}" t="{kind}"><v>{value}</v></c>')
        sheet_rows.append(f'<row r="{row_no}">{"".join(parts)}</row>')
    sheet = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0"?><workbook xmlns="{MAIN}" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{MAIN}">{strings}</sst>')


def test_workbook_scan_reads_cells_by_reference(spark):
    folder = fresh("workbooks")
    shared = ["Cuadro 1", "AREA # 00101", "Alfa", "Edad", "RESUMEN"]
    write_workbook(
        os.path.join(folder, "censo_a.xlsX"),
        [
            (1, [("A1", "s", 0)]),
            (3, [("B3", "s", 1), ("C3", "s", 2)]),
            (4, [("B4", "s", 3), ("G4", "inlineStr", "beyond the grid")]),
            (5, [("B5", "n", "0"), ("C5", "n", "10.0"), ("D5", "str", "25,0"), ("E5", "n", "2.35")]),
            (6, [("B6", "n", "1"), ("C6", "n", "30"), ("D6", "inlineStr", "75.0"), ("E6", "n", "100")]),
            (9, [("B9", "s", 4)]),
        ],
        shared,
    )
    with open(os.path.join(folder, "notes.txt"), "w") as handle:
        handle.write("not a workbook")
    grid = workbook_scan(spark, folder)
    got = {r.row_no: tuple(r)[2:] for r in grid.collect()}
    assert got == {
        1: ("Cuadro 1", None, None, None, None),
        3: (None, "AREA # 00101", "Alfa", None, None),
        4: (None, "Edad", None, None, None),
        5: (None, "0", "10", "25,0", "2.35"),
        6: (None, "1", "30", "75.0", "100"),
        9: (None, "RESUMEN", None, None, None),
    }
    flat = [tuple(r)[2:] for r in flatten_sections(grid).orderBy("row_no").collect()]
    assert flat == [(101, "Alfa", 0, 10, 25.0, 2.35), (101, "Alfa", 1, 30, 75.0, 100.0)]


def test_text_lines_numbers_lines_across_splits(spark):
    folder = fresh("lines")
    lines_a = [f"line {i} " + "x" * (i % 7) for i in range(1, 3001)]
    with open(os.path.join(folder, "a.txt"), "w") as handle:
        handle.write("\n".join(lines_a) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as handle:
        handle.write("first\nsecond\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 3
        df = text_lines(spark, folder)
        got = {(os.path.basename(r.file), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {("a.txt", i + 1): text for i, text in enumerate(lines_a)}
    expected.update({("b.txt", 1): "first", ("b.txt", 2): "second"})
    assert got == expected


def test_text_lines_keep_their_numbers_when_the_split_layout_changes(spark):
    folder = fresh("layout")
    lines = [f"line {i} " + "x" * (i % 11) for i in range(1, 20001)]
    with open(os.path.join(folder, "a.txt"), "w") as handle:
        handle.write("\n".join(lines) + "\n")
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "2")
    try:
        df = text_lines(spark, folder)
        spark.conf.set(setting, "64")
        assert {r.line_no: r.line for r in df.collect()} == dict(enumerate(lines, 1))
        assert df.count() == len(lines)
    finally:
        spark.conf.unset(setting)


def test_csv_scan_reads_line_breaks_inside_quotes(spark):
    folder = fresh("multi-line")
    with open(os.path.join(folder, "a.csv"), "w") as handle:
        handle.write('activity_code,activity\n7,"two\nlines"\n8,\n')
    got = csv_scan(spark, folder, MODEL_SCHEMAS["activity"], multi_line=True)
    assert sorted(map(tuple, got.collect())) == [(7, "two\nlines"), (8, None)]


def test_csv_scan_preamble_skips_lines_and_header(spark):
    folder = fresh("preamble")
    schema = MODEL_SCHEMAS["school"]
    body = [
        "Padrón", "Relevamiento", "x", "", "Fuente,, sin validar", ",,,",
        "Cueanexo,Nombre,Sector,Mail,Teléfono,Código de área",
        '020050001,"Escuela ""Sol"", anexo",Estatal,,4013883, 011',
        "020050002,Colegio,Privado,NA,,",
    ]
    with open(os.path.join(folder, "p.csv"), "w") as handle:
        handle.write("\n".join(body) + "\n")
    got = [tuple(r) for r in csv_scan_preamble(spark, folder, 6, schema).orderBy("school_id").collect()]
    assert got == [
        ("020050001", 'Escuela "Sol", anexo', "Estatal", None, "4013883", " 011"),
        ("020050002", "Colegio", "Privado", None, None, None),
    ]


def test_csv_scan_turns_missing_tokens_into_null(spark):
    folder = fresh("csv")
    with open(os.path.join(folder, "a.csv"), "w") as handle:
        handle.write("activity_code,activity\n11110,Cultivo\nN/A,NA\n12,\" padded \"\n")
    got = sorted(map(tuple, csv_scan(spark, folder, MODEL_SCHEMAS["activity"]).collect()), key=repr)
    assert got == sorted([(11110, "Cultivo"), (None, None), (12, " padded ")], key=repr)


def test_model_export_round_trip(spark):
    tables = {}
    for name, schema in MODEL_SCHEMAS.items():
        rows = []
        for i in range(3):
            row = []
            for f in schema.fields:
                if f.dataType.simpleString() == "bigint":
                    row.append(i if i != 1 else None)
                else:
                    row.append([' a "quoted", comma ', "", None][i])
            rows.append(tuple(row))
        tables[name] = spark.createDataFrame(rows, schema)
    model = Model(**tables)
    directory = os.path.join(fresh("export"), "model")
    counts = {r.table: r.rows for r in export_model(spark, model, directory).collect()}
    assert counts == {name: 3 for name in MODEL_SCHEMAS}
    back = spark.read.options(header="true", escape='"').schema(MODEL_SCHEMAS["school"]).csv(f"{directory}/school")
    expected = [tuple(None if v == "" else v for v in r) for r in tables["school"].collect()]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)
    assert not csv_sink_overwrites(spark, directory)


def csv_sink_overwrites(spark, directory):
    try:
        csv_sink({"school": spark.range(1)}, directory)
    except Exception:
        return False
    return True


# Invented registry files: a preamble, a header that repeats level labels for
# other modalities, quoted fields and a carriage return.
HEADER = (
    "Cueanexo,Nombre,Sector,Jurisdicción,Departamento,Ámbito,Domicilio,C. P.,Código de localidad,Localidad,"
    "Código de área,Teléfono,Mail,Nivel inicial - Jardín maternal,Nivel inicial - Jardín de infantes,Primario,"
    "Secundario,Secundario - INET,SNU,SNU - INET,Primario,Secundario,SNU"
)
PREAMBLE = ["Padrón", "Relevamiento anual", "Jurisdicción: 02", "", "Fuente: registro,, sin validar", ",,,Común,,"]


def registry_rows():
    a = PREAMBLE + [
        HEADER,
        '02005000102,"Instituto ""Bravo"", anexo",Estatal,Ciudad Capital, CENTRO,Urbano,Av. 1,B3676XAB,02305211,Villa,,,,,1,,, ,,,1,1,1',
        "",
        "02005000202,Colegio,Estatal,Ciudad Capital,DR. ALEGRE,Rural Disperso,Av. 2,,02216533,Bravo,,4013883,e@x.org,X,0,,,,, ,,,\r",
    ]
    reordered = HEADER.split(",")
    reordered[0], reordered[1] = reordered[1], reordered[0]
    b = PREAMBLE + [",".join(reordered), "Escuela,06001000101,Privado,Sur,Norte,Urbano,Calle,,1,Loc,,,,,,,,,,1,,,"]
    return [("a.csv", i + 1, line) for i, line in enumerate(a)] + [("b.csv", i + 1, line) for i, line in enumerate(b)]


def test_csv_fields_tokenizer(spark):
    df = spark.createDataFrame([('a,"b, ""c""",,d ',), ('"",x',), ("",), ('"' + "y" * 20000 + '"',)], "line string")
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got[0] == ["a", 'b, "c"', None, "d "]
    assert got[1] == [None, "x"]
    assert got[2] == [None]
    assert got[3] == ["y" * 20000]


def test_parse_registry_maps_by_first_header_label(spark):
    lines = spark.createDataFrame(registry_rows(), REGISTRY_LINES).repartition(3)
    got = {(r.file, r.line_no): r for r in parse_registry(lines).collect()}
    assert set(got) == {("a.csv", 8), ("a.csv", 10), ("b.csv", 8)}
    first = got[("a.csv", 8)]
    assert first.school_id == "02005000102"
    assert first.name == 'Instituto "Bravo", anexo'
    assert first.department == " CENTRO"
    assert [first[f"level_{k}"] for k in range(1, 8)] == [None, "1", None, None, " ", None, None]
    second = got[("a.csv", 10)]
    assert (second.level_1, second.level_2, second.level_7) == ("X", "0", " ")
    assert second.email == "e@x.org"
    other = got[("b.csv", 8)]
    assert (other.school_id, other.name, other.level_7) == ("06001000101", "Escuela", "1")
    assert parse_registry(lines).where(F.col("level_6").isNotNull()).count() == 0


def test_raw_files_build_the_same_model_inputs(spark):
    from regiostat.plans import reports
    from regiostat.plans.model import build_model
    from regiostat.sources.raw_files import read_raw_files

    base = fresh("raw")
    employment = os.path.join(base, "employment")
    os.makedirs(employment)
    with open(os.path.join(employment, "part.csv"), "w") as handle:
        handle.write("clae6,anio,in_departamentos,departamento,provincia_id,provincia,genero,Empleo,Establecimientos,empresas_exportadoras\n")
        handle.write("11111,2022,2001,Centro,2,CAPITAL,Mujeres,30,1,2\n")
        handle.write("11111,2022,2001,Centro,2,CAPITAL,Varones,NA,1,0\n")
        handle.write("11111,2021,2002,Güemal,2,CAPITAL,Varones,5,1,0\n")
    activity = os.path.join(base, "activity.csv")
    with open(activity, "w") as handle:
        handle.write('clae6,clae6_desc\n11111,"Cultivo, cereales"\n')
    registry = os.path.join(base, "registry")
    os.makedirs(registry)
    with open(os.path.join(registry, "a.csv"), "w") as handle:
        handle.write("\n".join(line for f, _, line in registry_rows() if f == "a.csv") + "\n")
    census = os.path.join(base, "census")
    os.makedirs(census)
    write_workbook(
        os.path.join(census, "c.xlsx"),
        [(1, [("B1", "s", 0), ("C1", "s", 1)]), (2, [("B2", "n", "3"), ("C2", "n", "10"), ("D2", "n", "1"), ("E2", "n", "1")])],
        ["AREA # 02001", "Centro"],
    )
    raw = read_raw_files(spark, employment, activity, registry, census)
    model = build_model(spark, raw)
    assert sorted(map(tuple, model.department.collect())) == [(2001, 2, "CENTRO"), (2002, 2, "GUEMAL"), (99999, 94, "ISLAS LEJANAS")]
    assert [tuple(r) for r in reports.jobs_by_department(model).collect()] == [("CAPITAL", "CENTRO", 30), ("CAPITAL", "GUEMAL", None)]
    assert [tuple(r) for r in model.population.collect()] == [(2001, 3, 10)]
    located = {r.school_id: r.department_id for r in model.school_location.collect()}
    assert located == {"02005000102": None, "02005000202": 22001}


def test_repeated_registry_ids_are_counted_per_whole_record(spark):
    from regiostat.plans.checks import school_duplicate_ids
    from regiostat.plans.model import stage_schools

    rows = registry_rows()
    record = next(line for f, n, line in rows if f == "a.csv" and n == 8)
    changed = record.replace(",Urbano,", ",Rural Disperso,")
    extra = [("c.csv", i + 1, line) for i, line in enumerate(PREAMBLE + [HEADER, record, record, changed])]
    lines = spark.createDataFrame(rows + extra, REGISTRY_LINES)
    got = {r.school_id: (r.rows, r.distinct_rows) for r in school_duplicate_ids(stage_schools(parse_registry(lines))).collect()}
    assert got == {"02005000102": (4, 2)}
