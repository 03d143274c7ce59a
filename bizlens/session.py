"""Session helpers: the shared work folder and lineage cuts.

Jobs that write intermediate or published datasets put them under the folder
the cluster names in `spark.checkpoint.dir`, which must be on shared storage
(HDFS, S3, ...). The same folder backs `DataFrame.checkpoint()`.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Reads `spark.checkpoint.dir` (or the directory set on the SparkContext).
    When neither is set, a local session (such as a test) gets a fresh
    folder of its own; a cluster session must name a shared folder, since
    executors on other machines read what is written there.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        d = tempfile.mkdtemp(prefix="bizlens-ckpt-")
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/bizlens/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` to the reliable checkpoint folder and return it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks, threads: int = 4) -> list:
    """Run independent callables that each launch Spark jobs from a few
    threads, so the scheduler overlaps their stages; results in order."""
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers.

    Operators that run pandas code on executors call this first. The
    package's modules are zipped, written once per content hash to the
    shared checkpoint folder and registered with `addPyFile`, so executors
    fetch them from there.
    """
    sc = spark.sparkContext
    if getattr(sc, "_bizlens_shipped", False):
        return
    import bizlens

    pkg_dir = os.path.dirname(os.path.abspath(bizlens.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, names in sorted(os.walk(pkg_dir)):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.join("bizlens", os.path.relpath(full, pkg_dir)))
    data = buf.getvalue()
    target = f"{checkpoint_dir(spark)}/bizlens-pyfiles/bizlens-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    sc._bizlens_shipped = True
