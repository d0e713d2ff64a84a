"""Session-level helpers: where stages and checkpoints live."""

from __future__ import annotations

import functools
import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and stages are written beneath it, so on a
    cluster it must be a shared file system, and the job refuses to guess one.
    In local mode, where one process does all the work, a temporary folder serves.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not root and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an HDFS or object-store path) before running fuelcast jobs"
            )
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="fuelcast-"))
    # Without the setting, the folder that Spark made under the one it was given.
    return (root or context.getCheckpointDir()).rstrip("/")


def input_fingerprint(spark: SparkSession, source: str) -> str:
    """Digest of the path, size and time of every file under ``source``.

    Spark lists the files without reading them. A table rewritten in place at the
    same size counts as new.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    of_file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(of_file)).first()
    return f"{count}:{total}"


# Layout version of append-only stages (fetched pages, the headline table, stream
# sinks); bump it when their files change shape.
APPEND_STAGE_LAYOUT = "6"


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this package's source, so derived stages of older code are never reused."""
    h = hashlib.sha1()
    root = os.path.dirname(os.path.abspath(__file__))
    for folder, dirs, files in sorted(os.walk(root)):
        dirs.sort()
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode("utf-8"))
                    h.update(f.read())
    return h.hexdigest()


def stage_path(spark: SparkSession, name: str, source: str, follow_input: bool = True) -> str:
    """The folder of one named stage derived from the input folder ``source``.

    With ``follow_input`` the folder also depends on the input's fingerprint
    and on this package's code, so a saved stage is reused only while both are
    unchanged. Without it the folder depends on the input path and the stage
    layout version alone: an append-only stage (such as fetched pages) then
    keeps growing as the input grows and is never redone.
    """
    key = source.rstrip("/")
    if follow_input:
        key = f"{key}|{input_fingerprint(spark, source)}|{code_digest()}"
    else:
        key = f"{key}|layout-{APPEND_STAGE_LAYOUT}"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/fuelcast-stages/{digest}/{name}"
