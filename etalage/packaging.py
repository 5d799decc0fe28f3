"""Give every executor this package, so that functions sent there can import it."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import etalage

ARCHIVE = "etalage-package"


def share_package(spark: SparkSession) -> None:
    """Send the package to the executors once per application; later calls do nothing."""
    context = spark.sparkContext
    if any(os.path.basename(f) == f"{ARCHIVE}.zip" for f in context.listFiles):
        return
    source = os.path.dirname(os.path.abspath(etalage.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="etalage-"), ARCHIVE)
    context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(source), os.path.basename(source)))
