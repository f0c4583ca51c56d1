"""Session settings and the shared working folder used for checkpoints and sinks."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library expects: UTC session time, adaptive execution
# (partition coalescing and skew-join splitting), and the RocksDB state store for
# streaming state that can outgrow executor memory, of which a micro-batch saves only the changes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A union keeps the partitions of its parts side by side.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(app_name: str = "floe", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            # Static settings cannot change on a running session; they were set at start.
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink folders and lineage cuts all live below it, so that they
    survive the loss of any executor.  On a cluster it must be set, to storage that every
    node can reach.  Only a local master, whose executors share the machine, gets a new
    temporary folder where it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage that every node can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="floe-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark ``run(spark, data_dir, ...)`` as a complete job: it applies the settings that the
    library relies on and makes the package importable on executors first."""
    @functools.wraps(run)
    def prepared(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_job_conf(spark)
        ship_package(spark)
        return run(spark, *args, **kwargs)

    return prepared


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` below the checkpoint root.

    Passing the same ``run_id`` again returns the same folder, which is how a
    stopped streaming job finds its checkpoint and output to resume from.
    """
    return f"{checkpoint_root(spark)}/floe/{job}/{run_id or uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make ``floe`` importable on executors by adding it as a zipped Python file.

    Jobs that run Python on executors (pandas functions, state processors) pickle
    references to this package; on a cluster where it is not installed on every
    node this distributes it with the job.  Only once per Spark context.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_floe_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="floe-pkg-"), "floe.zip")
    with zipfile.ZipFile(out, "w") as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    sc._floe_shipped = True
