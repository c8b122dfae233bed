"""Where jobs keep their tables, models and streaming checkpoints.

Everything a job writes goes under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, read from the session.  Only a local-mode session
without that setting gets a fresh temporary folder, which is then also
registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ridecast-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ridecast/{purpose}-{uuid.uuid4().hex[:12]}"


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this process created (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; an existing one stays."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the files and folders directly below ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return sorted(status.getPath().getName() for status in found)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used for small intermediate tables that several later stages read (for
    example hourly counts feeding the hour spine, the top-k and the dense
    grid), so the raw input is scanned once and a lost executor does not
    force recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_copy(df, purpose: str):
    """Write ``df`` as parquet to a new folder under the shared checkpoint folder and read it back.

    Like :func:`materialize`, for wide tables: a checkpoint also keeps what is known
    about the columns, and working that out for a condition on dozens of renamed
    columns takes more memory than the driver has.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_fingerprint(spark: SparkSession, paths, extra: str = "") -> str:
    """A short hash of the files under ``paths`` (name, size, modification time) and ``extra``.

    Lets a job reuse an artifact built from exactly the same inputs, such as
    a pinned model trained from an unchanged feature table.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1(extra.encode())
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:16]
