"""Versioned snapshot folders on any Hadoop-compatible file system.

A landed table lives under one root folder.  Every write goes to a new
version folder beneath it, named so that names sort by time; the writer's
commit marker (``_SUCCESS``) is created only once all part files are in
place.  The current snapshot is the newest version with a marker.  Hence:

* a rerun adds a new version and never duplicates rows;
* a failed or interrupted write leaves a version without a marker, which
  readers never see, and the previous snapshot stays current;
* nothing is deleted: older versions are kept for the retention policy
  of the lake, not removed by the job.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"
VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_version_path(root: str) -> str:
    """A fresh version folder under ``root``, sorting after earlier ones."""
    stamp = f"{time.time_ns():020d}"
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, root: str) -> list[tuple[str, bool]]:
    """All version folders under ``root`` in write order, with commit state."""
    out = []
    for name in list_children(spark, root):
        if not name.startswith(VERSION_PREFIX):
            continue
        path = f"{root.rstrip('/')}/{name}"
        out.append((path, exists(spark, f"{path}/{COMMIT_MARKER}")))
    return out


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None."""
    committed = [p for p, ok in versions(spark, root) if ok]
    return committed[-1] if committed else None


def uncommitted_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders left by interrupted writes; readers ignore them."""
    return [p for p, ok in versions(spark, root) if not ok]


def _plain(path: str) -> str:
    """A path without a local-file scheme or trailing slash, for comparing."""
    return re.sub(r"^file:(//)?", "", path).rstrip("/")


def inventory(spark: SparkSession, roots: dict[str, str], keep: int = 2, in_use: set[str] | None = None):
    """One row per version folder of each named root, with retention advice.

    ``expire`` is true for folders never committed (an interrupted write)
    and for committed ones older than the newest ``keep`` that no
    registered table points at (``in_use``).  Nothing is removed here;
    the lake's retention job acts on the list.  Listing is file-system
    metadata, one entry per version.
    """
    in_use = {_plain(p) for p in (in_use or set())}
    rows = []
    for name, root in sorted(roots.items()):
        found = versions(spark, root)
        committed = [p for p, ok in found if ok]
        newest = set(committed[-keep:]) if keep > 0 else set()
        current = committed[-1] if committed else None
        for path, ok in found:
            referenced = _plain(path) in in_use
            expire = (not ok) or (path not in newest and not referenced)
            rows.append((name, path.rsplit("/", 1)[-1], ok, path == current, referenced, expire))
    return spark.createDataFrame(
        rows,
        "table_name string, version string, committed boolean, current boolean, "
        "registered boolean, expire boolean",
    )
