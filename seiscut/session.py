"""Session helpers: checkpoint and output folders, and a local session for tests and tools."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.seiscut.outputDir"

# Tables that materialize has written for the outcome being made, if any.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the context (``setCheckpointDir``) or ``spark.checkpoint.dir``.
    Only a local session with none set gets a fresh private folder; on a
    cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        conf = tempfile.mkdtemp(prefix="seiscut-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let writes that run meanwhile remove their shuffle files as soon as they end.

    Otherwise these stay on disk until the JVM happens to collect the plan, often to the end of a long job.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df):
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Used where one stage feeds several outputs or where two passes must see
    the same rows: it is computed once, its lineage is cut (a lost executor
    costs a re-read, not a recompute), and the re-read carries real size
    statistics for adaptive execution and prunes columns.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.parquet(path)
    passing = _PASSING.get()
    if passing is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def outcome_of(make: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` what ``make`` returns, then remove the tables that ``make`` itself materialized.

    Long jobs write many tables on the way, which together may be several times their
    input. Nothing but the returned frame may read them later.
    """
    passing: list[str] = []
    outer = _PASSING.set(passing)
    try:
        df = make()
    finally:
        _PASSING.reset(outer)
    out = materialize(df)
    spark = df.sparkSession
    for path in passing:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return out


def keep(df):
    """Cache a small, deterministic frame that several steps reuse.

    Unlike :func:`materialize` this keeps the lineage: a lost block is
    recomputed, which gives the same rows, so it suits frames whose inputs
    are small (parsed requests, selections, the channel catalog).
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def output_root(spark: SparkSession) -> str:
    """Folder for result files: ``spark.seiscut.outputDir``, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(os.path.dirname(base.rstrip("/")) or base, "seiscut-results")


def local_session(cores: int = 8, app: str = "seiscut") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Skipped when the package is installed (site-packages) or already shipped
    to this application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in pkg_dir:
        _SHIPPED.add(app)
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="seiscut-pyfiles-"), "seiscut.zip")
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
