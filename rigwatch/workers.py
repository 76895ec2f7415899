"""Make the package importable by the Python workers that run pandas UDFs.

Spark starts Python workers with the ``PYTHONPATH`` it is given in
``SparkContext.environment``. Operators that run Python on executors call
``ensure_importable`` before building their plan, which adds the folder this
package was imported from. On a cluster the package must be installed at the
same place on every executor (for example baked into the image, or shipped
with ``--py-files``).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ensure_importable(spark: SparkSession) -> None:
    env = spark.sparkContext.environment
    parts = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_ROOT not in parts:
        env["PYTHONPATH"] = os.pathsep.join(parts + [PACKAGE_ROOT])
