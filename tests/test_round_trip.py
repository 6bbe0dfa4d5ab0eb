"""The CSV export of the model read back and compared with the model, against a count in plain Python."""

import os
from collections import Counter

from regiostat.plans.model import Model, build_model
from regiostat.plans.suite import round_trip_model
from regiostat.sources.schemas import MODEL_SCHEMAS
from regiostat.sources.tables import RawInputs

COUNTS = ("model_rows", "read_rows", "rows_lost", "rows_gained")


def brute_force(spark, model, directory):
    """Per table, the multiset difference of the model and the files, computed on collected rows."""
    out = {}
    for name, schema in MODEL_SCHEMAS.items():
        def norm(rows):
            return Counter(tuple(None if v == "" else v for v in r) for r in rows)

        model_rows = norm(getattr(model, name).select(*schema.fieldNames()).collect())
        back = spark.read.options(header="true", quote='"', escape='"', multiLine="true").schema(schema).csv(f"{directory}/{name}")
        read_rows = norm(back.collect())
        out[name] = (
            sum(model_rows.values()),
            sum(read_rows.values()),
            sum((model_rows - read_rows).values()),
            sum((read_rows - model_rows).values()),
        )
    return out


def run(spark, model, directory):
    return {r.table: tuple(r[c] for c in COUNTS) for r in round_trip_model(spark, model, directory).collect()}


def test_round_trip_counts_match_a_brute_force_count(spark, scratch_dir):
    # Made-up values: quotes, commas, edge spaces, empty text, NULLs, repeated
    # rows, and a line break inside a field.
    texts = [' a "quoted", comma ', "", None, "plain", "plain", "two\nlines"]
    tables = {}
    for name, schema in MODEL_SCHEMAS.items():
        rows = []
        for i, text in enumerate(texts):
            rows.append(
                tuple(
                    (None if i == 2 else i % 4) if f.dataType.simpleString() == "bigint" else text
                    for f in schema.fields
                )
            )
        tables[name] = spark.createDataFrame(rows, schema)
    model = Model(**tables)
    directory = os.path.join(scratch_dir, "round-trip-made-up")
    got = run(spark, model, directory)
    assert got == brute_force(spark, model, directory)
    assert all(v == (len(texts), len(texts), 0, 0) for v in got.values())


def test_round_trip_of_the_built_model(spark, data_dir, scratch_dir):
    model = build_model(spark, RawInputs.load(spark, os.path.join(data_dir, "sf0.001")))
    directory = os.path.join(scratch_dir, "round-trip-model")
    got = run(spark, model, directory)
    assert set(got) == set(MODEL_SCHEMAS)
    assert got == brute_force(spark, model, directory)
