"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tidemark", shuffle_partitions: int = 8,
                  driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB at the target scale.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder on this cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_run_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder as by ``new_run_dir`` that is deleted at the end: for tables that no later step reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, name))
    try:
        yield path.toString()
    finally:
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Jobs with a Python step (Arrow-batched decoding, a pandas UDF) call this
    once per Spark context; the zip is built on the driver and distributed by
    Spark to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import tidemark

    pkg = os.path.dirname(os.path.abspath(tidemark.__file__))
    fd, path = tempfile.mkstemp(prefix="tidemark-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(app)
