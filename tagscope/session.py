"""Session helpers: the shared folder for checkpoints and job state.

On a cluster, ``spark.checkpoint.dir`` names a folder that every executor
can reach; restartable jobs keep their state and staging tables under it.
The setting is read from the session.  Only when it is unset (a local run)
does ``shared_dir`` fall back to a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        d = tempfile.mkdtemp(prefix="tagscope-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable: sets the context's checkpoint
    folder from ``spark.checkpoint.dir`` when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tagscope/{job}/{uuid.uuid4().hex}"


def build_session(app_name: str = "tagscope", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive query
    execution with partition coalescing and skew-join splitting, UTC, and
    the RocksDB state store for the stateful streams (address and document
    state grows with the data)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``tagscope`` importable in Python workers.

    Jobs whose tasks run Python code (bulk delivery) need the package on every
    executor.  A one-task probe checks whether it is already installed there;
    if not, the package is zipped once per application into the shared folder
    and added with ``addPyFile``.  A shared folder on a non-local file system cannot be
    written from Python, so there the package must be installed on the
    executors (or passed with ``--py-files``)."""
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    def probe(_):
        # Nested, so it is pickled by value and unpickles on a worker that
        # lacks the package.
        import importlib.util

        return importlib.util.find_spec("tagscope") is not None

    if sc.parallelize([0], 1).map(probe).first():
        _SHIPPED.add(app)
        return
    target = run_folder(spark, "package")
    if "://" in target and not target.startswith("file:"):
        raise RuntimeError("install tagscope on the executors or pass it with --py-files; " f"{target} is not a local path")
    local = target[len("file:") :] if target.startswith("file:") else target
    os.makedirs(local, exist_ok=True)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(local, "tagscope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Writes ``df`` once to the shared checkpoint folder and returns a
    DataFrame reading it back, with its lineage cut.

    Used for a small intermediate that several branches of one job read (so
    the input is scanned once); a lost executor costs a re-read of the
    checkpoint, not a recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str, partition_by: tuple[str, ...] = ()):
    """Writes ``df`` as a Parquet table in a new folder under the shared
    folder and returns a DataFrame reading it.

    Unlike a checkpoint, the table has a known size, so Spark broadcasts it
    in later joins exactly when it is below the broadcast threshold, and it
    carries no partitioning, so adaptive execution can split skewed joins on
    either side."""
    path = run_folder(df.sparkSession, job)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
