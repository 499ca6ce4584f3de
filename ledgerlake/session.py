"""Session helpers: where jobs keep durable intermediate data.

Jobs that write (landing, promotion, streams, iterative algorithms) keep their
output and checkpoints under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; nothing here
invents a machine-local folder.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``; when the session names none, a
    ``_checkpoints`` folder under the session's ``spark.sql.warehouse.dir`` (the
    location the session already uses for managed tables) is used and set.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = warehouse.rstrip("/") + "/_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", found)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
