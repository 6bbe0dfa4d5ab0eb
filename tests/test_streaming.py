"""The registry parser over a stream of landing line tables."""

import glob
import os
import tempfile

from regiostat.sources.registry import parse_registry
from regiostat.sources.schemas import REGISTRY_LINES
from regiostat.streaming import parse_registry_stream, parsed_registry_schema, read_parsed_registry
from tests.rows import norm_rows
from tests.test_sources import registry_rows


def land_files(spark, source):
    rows = registry_rows()
    by_file = {}
    for row in rows:
        by_file.setdefault(row[0], []).append(row)
    for i, file_rows in enumerate(by_file.values()):
        spark.createDataFrame(file_rows, REGISTRY_LINES).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    return rows


def test_stream_parses_each_landing_file_once(spark):
    base = tempfile.mkdtemp(prefix="regiostat-stream-")
    source, target, state = (os.path.join(base, p) for p in ("in", "out", "state"))
    rows = land_files(spark, source)
    query = parse_registry_stream(spark, source + "/*", target, state, available_now=True, max_files_per_trigger=1)
    query.awaitTermination(120)
    got = read_parsed_registry(spark, target)
    expected = parse_registry(spark.createDataFrame(rows, REGISTRY_LINES))
    assert got.schema == parsed_registry_schema()
    assert norm_rows(got.collect()) == norm_rows(expected.collect())
    query = parse_registry_stream(spark, source + "/*", target, state, available_now=True)
    query.awaitTermination(120)
    assert read_parsed_registry(spark, target).count() == expected.count()


def test_reader_skips_unfinished_attempts(spark):
    base = tempfile.mkdtemp(prefix="regiostat-stream-")
    source, target, state = (os.path.join(base, p) for p in ("in", "out", "state"))
    rows = land_files(spark, source)
    query = parse_registry_stream(spark, source + "/*", target, state, available_now=True)
    query.awaitTermination(120)
    expected = norm_rows(read_parsed_registry(spark, target).collect())
    assert len(expected) == parse_registry(spark.createDataFrame(rows, REGISTRY_LINES)).count()
    # A made-up attempt that failed half-way: records written, no success marker.
    batch = sorted(glob.glob(os.path.join(target, "batch_id=*")))[0]
    failed = os.path.join(batch, "attempt=0-failed")
    spark.read.parquet(*glob.glob(os.path.join(batch, "attempt=*"))).write.parquet(failed)
    os.remove(os.path.join(failed, "_SUCCESS"))
    assert norm_rows(read_parsed_registry(spark, target).collect()) == expected


def test_reader_of_an_empty_target(spark):
    base = tempfile.mkdtemp(prefix="regiostat-stream-")
    got = read_parsed_registry(spark, os.path.join(base, "out"))
    assert got.count() == 0
    assert got.schema == parsed_registry_schema()
