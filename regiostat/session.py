"""Session-level helpers: where durable intermediate results go."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    It is ``spark.checkpoint.dir`` as the cluster configures it. Only a local
    session without that setting gets a fresh folder of its own (one per
    application), since there every task runs on the same machine; a cluster
    without the setting is an error, because a machine-local folder would not
    survive losing an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.conf.get("spark.master", "")
    if master.startswith("local"):
        key = spark.conf.get("spark.app.id", None) or str(id(spark))
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="regiostat-tables-")
        return _LOCAL_ROOTS[key]
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, not yet existing folder name for a written table.

    All of them lie in one folder per application under the shared checkpoint
    root; it may be removed once the application has ended.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/regiostat-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Computes ``df`` once, writes it as Parquet to a new shared folder and reads it back.

    This cuts the lineage like a checkpoint, in one computation (a reliable
    RDD checkpoint would compute the plan a second time to write it), and the
    table read back carries its real file size, which the planner uses when it
    decides whether a join side is small enough to broadcast. Later readers
    start from the files, so a lost executor costs a re-read, not a
    recomputation from the raw inputs.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_dimension(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialises a small table derived from big inputs and broadcasts it if its size allows.

    The table is computed once, so the big input is scanned once however many
    joins use it, and joins against it avoid shuffling the big side whenever
    the counted rows are within the broadcast bound.
    """
    from regiostat.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

    return broadcast_if_small(materialize(df), BROADCAST_MAX_ROWS if max_rows is None else max_rows)
