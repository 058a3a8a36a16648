"""Where jobs land their tables, models and streaming progress.

Jobs write into one shared folder named by the cluster: the session's
``spark.checkpoint.dir`` (the folder Spark also uses to cut lineage).  Each
input data folder gets its own sub-folder for what is kept between runs;
tables that only one call needs get a new folder each time, so no call ever
overwrites what another one still reads.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "tarmac"

_local_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and progress.

    Only a session in local mode, whose tasks all run in one process, may
    leave ``spark.checkpoint.dir`` unset; it gets a temporary folder of its
    own, which the next session does not find again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if context.applicationId not in _local_roots:
        _local_roots[context.applicationId] = tempfile.mkdtemp(prefix=f"{PACKAGE_FOLDER}-")
    return _local_roots[context.applicationId]


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for one input data folder."""
    norm = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the table or model ``name`` derived from ``data_dir``."""
    return f"{shared_root(spark)}/{PACKAGE_FOLDER}/{dataset_tag(data_dir)}/{name}"


def version_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new version folder of the kept table ``name``.

    Folder names begin with the time in UTC, so the greatest name that holds
    a ``_SUCCESS`` file is the newest complete version.  Earlier versions stay
    readable for whoever still holds them.
    """
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_path(spark, data_dir, name)}/{now}-{uuid.uuid4().hex[:8]}"


def new_path(spark: SparkSession, name: str) -> str:
    """A folder that no other call uses, for a table or model called ``name``."""
    return f"{shared_root(spark)}/{PACKAGE_FOLDER}/runs/{name}-{uuid.uuid4().hex[:16]}"


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` that Spark has written completely."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().getName() for status in found or []]


class Stages:
    """Tables that one call writes to the shared folder and reads back.

    A landed table fixes its rows, cuts the lineage behind it, survives the
    loss of executors and tells the planner its true size, so joins with it
    are planned on facts.  ``discard`` removes tables that this object wrote
    and that no result needs any more.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._name = name
        self._made: dict[int, str] = {}

    def land(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet into a new folder and return the written table."""
        path = new_path(self._spark, self._name)
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Remove landed tables of this object."""
        jvm = self._spark._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(id(table)))
            path.getFileSystem(conf).delete(path, True)
