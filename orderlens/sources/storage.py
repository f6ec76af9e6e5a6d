"""Where jobs write: the shared folder of the cluster and per-run output folders.

Output and lineage cuts go to the folder the cluster names in ``spark.checkpoint.dir``. That
folder is reachable from every executor, so a lost executor never takes written data with it.
Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession


class RunExistsError(RuntimeError):
    """Raised when a run label's folder already exists; runs are never overwritten."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    A cluster must name one. A local-mode session without one (a single machine, where local
    disk is what every executor thread sees) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="orderlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def default_output_root(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/orderlens-output"


def new_run_id() -> str:
    """A fresh, sortable run label such as ``run-20180305T070809-1a2b3c4d``."""
    stamp = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


RUN_MARKER = "_RUN"


def claim_run_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` for a new run, failing if it already exists.

    The claim is the creation of a marker file without overwrite, which the file system
    performs atomically, so two runs started with the same label cannot both proceed.
    """
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        raise RunExistsError(f"run folder already exists: {path}")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(hpath, RUN_MARKER)
    try:
        fs.create(marker, False).close()
    except Exception as exc:  # the JVM raises FileAlreadyExistsException through Py4J
        raise RunExistsError(f"run folder already claimed: {path}") from exc
    return path


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename one file or folder through the cluster file system."""
    fs, hsrc = _fs_path(spark, src)
    _, hdst = _fs_path(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the files directly in ``folder`` ending in ``suffix``."""
    fs, hpath = _fs_path(spark, folder)
    return sorted(
        st.getPath().toString()
        for st in fs.listStatus(hpath)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    )


def total_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files below ``folder``."""
    fs, hpath = _fs_path(spark, folder)
    return fs.getContentSummary(hpath).getLength()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one new file through the cluster file system; an existing one is an error."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
