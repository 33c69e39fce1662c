"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or land tables write under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; only a local session without it gets a
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "tidemark") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("TIDEMARK_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets one private temporary folder for the application; a cluster
    session without it is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _ROOTS:
        return _ROOTS[app]
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidemark jobs")
        root = tempfile.mkdtemp(prefix="tidemark-")
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/rdd")
    _ROOTS[app] = root
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``tidemark`` importable in Python workers that run its pandas functions.

    When the package is installed on every executor this is not needed; when
    it is only on the driver's path, a zip of it is added with ``addPyFile``
    once per application, as ``spark-submit --py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    import tidemark
    package_dir = os.path.dirname(os.path.abspath(tidemark.__file__))
    staging = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "tidemark"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="tidemark")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
