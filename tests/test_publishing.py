"""The published model: whole versions only, and an update that equals a full build."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from regiostat.config import ModelConfig
from regiostat.plans import publishing
from regiostat.plans.suite import compare_tables
from regiostat.sources.schemas import MODEL_SCHEMAS
from regiostat.sources.tables import RawInputs, read_table


@pytest.fixture
def directory(scratch_dir):
    return os.path.join(scratch_dir, "published-" + uuid.uuid4().hex)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw, editions = RawInputs.load(spark, root), read_table(spark, root, "registry_editions")
    # Made-up text that a careless export would change
    address = F.when(F.crc32(F.col("school_id").cast("binary")) % 5 == 0, ' "Calle",\r1\r\n2\n').when(F.col("edition") % 2 == 0, "").otherwise(F.col("address"))
    return raw, editions.withColumn("address", address)


def different_rows(before, after):
    found = compare_tables("any", before, after).first()
    return found.rows_lost + found.rows_gained


def test_an_updated_model_equals_one_built_from_scratch(spark, inputs, directory, scratch_dir):
    raw, editions = inputs
    config = ModelConfig(year=2022)
    changes = {r.table: r for r in publishing.model_update(spark, directory, raw, editions, config).collect()}
    updated = publishing.published(spark, directory)
    whole = publishing.publish_year(spark, directory + "-whole", raw, editions, config)
    assert updated.version == 2 and set(updated.folders) == set(MODEL_SCHEMAS) == set(changes)
    for name in MODEL_SCHEMAS:
        assert different_rows(whole.read(spark, name), updated.read(spark, name)) == 0, name
        row = changes[name]
        assert row.rows_after == row.rows_before + row.added - row.removed == updated.read(spark, name).count()
    assert changes["level"].rows_after == 7 and changes["employment"].added > 0
    # the census and the activities did not change, so their files were kept
    folders = {name: os.path.dirname(folder) for name, folder in updated.folders.items()}
    assert folders["population"] == folders["activity"] != folders["school"]
    listed = publishing.schools_of_edition(editions, 2022)
    written = updated.read(spark, "school_location").select("address").distinct()
    assert different_rows(listed.select("address").distinct().where("address != ''"), written.where("address IS NOT NULL")) == 0


def test_readers_see_whole_versions_only(spark, directory):
    def tables(value):
        return {name: spark.range(3).select(*[F.lit(value).cast(f.dataType).alias(f.name) for f in schema.fields]) for name, schema in MODEL_SCHEMAS.items()}

    assert publishing.published(spark, directory).version == 0
    first = publishing.publish(spark, directory, tables(1))
    broken = tables(2)
    broken["school_level"] = broken["school_level"].withColumn("level_id", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        publishing.publish(spark, directory, broken)
    assert publishing.published(spark, directory) == first
    assert first.read(spark, "department").distinct().collect() == [(1, 1, "1")]

    second = publishing.publish(spark, directory, {"level": tables(3)["level"]}, kept=first)
    assert second.version == 2 and second.read(spark, "level").first().level_id == 3
    assert second.folders["school"] == first.folders["school"]
    assert first.read(spark, "level").first().level_id == 1  # a reader that began before goes on


def test_digests_ignore_order_and_count_repeats(spark):
    rows = spark.createDataFrame([(1, None), (None, "1"), (2, "x"), (2, "x")], "a long, b string")
    digest = publishing.content_digest(rows)
    assert digest == publishing.content_digest(rows.orderBy("b").repartition(3))
    others = [rows.distinct(), rows.union(rows.where("a = 2")), rows.select("b", "a"), rows.where("false")]
    assert len({digest, *map(publishing.content_digest, others)}) == 5
