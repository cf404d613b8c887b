"""Distribute this package to the executors, whose Python workers import it to run its NumPy code."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from voltrail.sources.files import Files
from voltrail.sources.scratch import create_application_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and register it with `addPyFile`, once per SparkContext.

    Skipped when the package runs from an archive, which is already among the application's Python files.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
        fs = Files(spark)
        zip_path = f"{create_application_folder(spark, 'code')}/{_PACKAGE_DIR.name}-modules.zip"
        fs.write_bytes(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.uri(zip_path))
        _shipped_contexts.add(spark.sparkContext)
