"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on.  AQE re-plans joins at run time (turning a
#: small lookup side into a broadcast and splitting skewed partitions such as
#: the hot manager), and a UTC session zone keeps timestamps engine-neutral.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "rentsignal",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write state, tables and checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset
    and the session runs in local mode is a fresh temporary folder taken;
    on a cluster a machine-local folder would not be visible to executors,
    so an unset setting is an error there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster before running rentsignal jobs"
        )
    folder = tempfile.mkdtemp(prefix="rentsignal-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
