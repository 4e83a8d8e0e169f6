"""Session helpers: where jobs put their own output.

Every job that writes (Parquet folders, catalog tables, stream checkpoints)
writes below one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is on shared storage, so
output and checkpoints survive the loss of any executor.  Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


def build_session(app_name: str = "tessera", master: str | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with settings suited to these jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time; times are UTC unless overridden.
    Extra settings are passed by name, e.g.
    ``build_session(**{"spark.sql.shuffle.partitions": "2000"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a new
    temporary folder is created and registered as the checkpoint folder.  On a
    cluster the setting is required: a machine-local folder would not survive
    the loss of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessera jobs on a cluster")
    local = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(local)
    return local


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply ``settings`` for the length of a block, and restore the session after it.

    A streaming query keeps the settings under which it was started.
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Folders handed out by new_folder in this process; only these may be removed.
_OWN_FOLDERS: set[str] = set()


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared root that no earlier run has used."""
    return register_own_folder(f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")


def register_own_folder(path: str) -> str:
    """Record a folder this process is about to create, so it may remove it later."""
    _OWN_FOLDERS.add(path)
    return path


def own_folders(prefix: str) -> list[str]:
    """Folders created by this process whose label starts with ``prefix``."""
    return sorted(p for p in _OWN_FOLDERS if p.rsplit("/", 1)[-1].startswith(prefix))


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    # Object stores have one scheme here and others in Spark.
    filesystem, inner = fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))
    return filesystem, inner.rstrip("/")


def remove_own_folder(path: str) -> bool:
    """Delete a folder this process created with :func:`new_folder`.

    Any other path is left alone and False is returned.
    """
    if path not in _OWN_FOLDERS:
        return False
    filesystem, inner = open_folder(path)
    if filesystem.get_file_info(inner).type == fs.FileType.Directory:
        filesystem.delete_dir(inner)
    _OWN_FOLDERS.discard(path)
    return True
