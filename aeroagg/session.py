"""Where jobs keep their outputs and checkpoints.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
When a session has none (a notebook, a unit test), the session's warehouse
folder is used instead.  On a cluster that folder must be shared too: a local path
is refused there, since other machines would not see what is written to it.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        return spark.conf.get(key, None) or None
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.checkpoint.dir``, else the warehouse folder."""
    base = _conf(spark, "spark.checkpoint.dir")
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_aeroagg"
        master = spark.sparkContext.master
        if not master.startswith("local") and urlparse(base).scheme in ("", "file"):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder; {base} is local to one machine")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint folder if the session did not configure one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(spark) + "/checkpoints")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job (UTC time, then random suffix)."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/runs/{job}/{new_run_id()}"


def state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder under the shared work folder where ``job`` keeps what it has loaded for ``data_dir``."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/state/{job}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, with ``schema`` when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
