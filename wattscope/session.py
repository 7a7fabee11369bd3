"""Where jobs keep the tables they write, and small file-system helpers.

Jobs that write tables (daily table, features, stores, stream outputs) put them in
the shared folder named by ``spark.checkpoint.dir``, so every executor can read
them back after a loss. A local session without that setting gets a private
temporary folder; a cluster session without it is refused, since a
machine-local folder would not survive an executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="wattscope-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (a commit marker) through the cluster file system."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same call (never one passed in by a caller)."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
