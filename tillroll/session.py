"""Session and shared-storage helpers.

Jobs that persist tables (validated purchases, quarantines, training sets,
models) write them below the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = "16g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``driver_memory`` only applies when this call starts the JVM; in local
    mode the driver's heap is also the executors' heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a private
    folder is created and registered; on a cluster the setting is required,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark)
    return f"{root}/tillroll/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tillroll`` importable by Python workers (once per context).

    Jobs that run Python inside tasks (``mapInPandas``) pickle references to
    this package; workers started elsewhere than the driver's working folder
    could not import it.  The package is zipped in memory, written to the
    shared checkpoint folder and added with ``addPyFile`` (the mechanism
    behind ``--py-files``).
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import io
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{fresh_dir(spark, 'package')}/tillroll.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
