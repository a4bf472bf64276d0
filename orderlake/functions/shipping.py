"""Making this package importable in executor Python workers.

Steps that run Python on executors (page parsing, JSON profiling) pickle
functions of this package by reference, so workers must be able to import it.
When the package is installed on the cluster nothing is needed; otherwise the
driver zips its own copy once per application and ships it with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ensure_on_executors(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parents[1]
    # The archive is only the driver's upload source; Spark copies it to executors.
    folder = tempfile.mkdtemp(prefix="orderlake-code-")
    archive = os.path.join(folder, "orderlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(pkg.rglob("*.py")):
            zf.write(path, path.relative_to(pkg.parent).as_posix())
    sc.addPyFile(archive)
    _SHIPPED.add(app)
