"""Where jobs keep the tables, models and stream checkpoints they write.

Everything lands under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    In local mode, where no cluster folder exists, a new folder is made once per
    application and registered as its checkpoint folder, so later jobs find it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_ROOT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if sc.getCheckpointDir():
        _LOCAL_ROOTS[app] = sc.getCheckpointDir().rstrip("/")
        return _LOCAL_ROOTS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="voltide-")
    sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    _LOCAL_ROOTS[app] = root
    return root


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for jobs over one input folder, kept apart by a short digest of its path."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/voltide/{digest}"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_dir(spark, data_dir)}/{name}"


def run_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new folder for one run, so that results of earlier runs stay as they are."""
    return f"{output_path(spark, data_dir, name)}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"
