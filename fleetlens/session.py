"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs never invent machine-local folders. Outputs go under a workspace that
is read from the session:

* ``fleetlens.workspace`` when set (a shared path on a cluster), else
* ``<spark.sql.warehouse.dir>/fleetlens``.

Lineage is cut with ``DataFrame.checkpoint()`` into the folder named by
``spark.checkpoint.dir``; when a session has none (as in tests), one is set
under the workspace.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "fleetlens.workspace"


def _strip_scheme_slash(path: str) -> str:
    return path.rstrip("/")


def workspace(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    ws = spark.conf.get(WORKSPACE_CONF, None)
    if ws:
        return _strip_scheme_slash(ws)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme_slash(warehouse) + "/fleetlens"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the workspace, e.g. ``output_path(spark, "snapshots")``."""
    return "/".join([workspace(spark), *parts])


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of datasets apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path under the workspace (one per invocation)."""
    return output_path(spark, *parts, uuid.uuid4().hex[:12])


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet"):
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def spread(df):
    """``df`` over all cores, however few files it was read from, for work that is slow for each row."""
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)


def work_out(df):
    """``df`` with its columns worked out once for each row. Without this, a filter on them repeats
    their expressions below, once for every mention."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def cut_lineage(df):
    """Materialise ``df`` reliably (survives executor loss) and cut its plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
