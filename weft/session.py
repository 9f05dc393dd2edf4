"""Session-level helpers: table loading, shared work folders, worker imports."""

from __future__ import annotations

import io
import logging
import os
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_shipped_lock = threading.Lock()
_shipped: set[str] = set()


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any store that Spark reads, is a folder."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def filesystem_for(path: str):
    """``(pyarrow filesystem, path on it)`` for a local path, a ``file:`` URI or ``scheme://`` URI."""
    from pyarrow import fs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem(), os.path.abspath(local)
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must materialise intermediate files (stream sinks and their
    checkpoints, files written and read back) place them here so that every
    executor sees them. The folder is configured by whoever owns the cluster;
    it is never invented here.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            # A Spark Connect session has no SparkContext; only the setting counts.
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return configured.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below :func:`work_dir` for one run of one job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, given: str | None, label: str) -> str:
    """The path a caller gave or, without one, a fresh folder below :func:`work_dir`, named in the log."""
    path = given or new_work_path(spark, label)
    log.info("%s: writing to %s", label, path)
    return path


def _package_zip() -> bytes:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make the ``weft`` package importable on Python workers.

    Python UDFs, Arrow UDFs and Python data sources refer to functions of this
    package by module name, so executors must be able to import it. The
    package is zipped in memory once per application, written to the shared
    work folder and added with ``addPyFile``.
    """
    try:
        sc = spark.sparkContext
        key = sc.applicationId
    except Exception:
        sc, key = None, f"connect-{id(spark)}"
    with _shipped_lock:
        if key in _shipped:
            return
        target = f"{new_work_path(spark, 'package')}/weft.zip"
        filesystem, path = filesystem_for(target)
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(path) as out:
            out.write(_package_zip())
        if sc is not None:
            sc.addPyFile(target)
        else:
            spark.addArtifacts(path, pyfile=True)
        _shipped.add(key)
