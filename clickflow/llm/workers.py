"""Python code on the executors."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).parents[1]
_shipped: set[str] = set()


def ship_package() -> None:
    """Send this package to the active session's executors, once per application.

    Operators with Python functions call it, so that a cluster needs only the
    third-party libraries installed.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId not in _shipped:
        target = Path(tempfile.mkdtemp(prefix="package-")) / PACKAGE.name
        context.addPyFile(shutil.make_archive(str(target), "zip", PACKAGE.parent, PACKAGE.name))
        _shipped.add(context.applicationId)
