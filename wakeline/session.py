"""Making this package importable by Python workers.

Grouped-map and pandas UDFs run in Python worker processes on executors,
which import this package to unpickle the functions. Unless the package is
already installed on every executor, ``ship_package`` zips it once per
SparkContext into the session's checkpoint storage and adds it with
``addPyFile``.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the SparkContext's Python path once."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if sc.getConf().get("spark.wakeline.installed", "false") == "true":
        _SHIPPED.add(app)
        return
    from wakeline.sources import fs

    path = fs.join(fs.work_dir(spark, "pyfiles"), "wakeline.zip")
    fs.write_bytes(spark, path, _package_zip())
    sc.addPyFile(path)
    _SHIPPED.add(app)
