"""Session settings and the shared working folder.

Every job runs with a UTC session time zone: bronze event times are epoch
microseconds and quote times carry their own offset, so the only zone that
gives stable dates is UTC.

Jobs that persist intermediate tables (refresh runs, merges, stream sinks and
checkpoints) write below the folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; it is read from the
session and never invented there. Only a local-mode session without the
setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates and ISO output depend on it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and persisted tables of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder when
    one was set programmatically). A local-mode session without either gets a
    fresh temporary folder; any other session without it is an error, because a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} must name a shared folder on a cluster session"
            )
        root = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerlake/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str) -> str:
    """The folder that every run of ``job`` shares, so that a run goes on where the last one stopped.

    It lies below the folder that ``spark.ledgerlake.dir`` names. Without that
    setting each run gets its own new folder.
    """
    root = spark.conf.get("spark.ledgerlake.dir", None)
    return f"{root.rstrip('/')}/{job}" if root else run_dir(spark, job)


def warehouse_root(spark: SparkSession) -> str:
    """The folder of the tables that every run replaces: below ``spark.ledgerlake.dir``, else the checkpoint root."""
    root = spark.conf.get("spark.ledgerlake.dir", None) or f"{checkpoint_root(spark).rstrip('/')}/ledgerlake"
    return f"{root.rstrip('/')}/warehouse"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Steps that run Python on executors (the cost fold, exact bar rounding)
    need ``ledgerlake`` there. A cluster gets it with the job (``--py-files``
    or an installed wheel); a local session started from another folder would
    not, so the package is zipped once per context and added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="ledgerlake-", suffix=".zip")
    with os.fdopen(fd, "wb") as fh, zipfile.ZipFile(fh, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def build_session(master: str = "local[*]", app: str = "ledgerlake",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume (UTC, ANSI, AQE with skew
    splitting)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark
