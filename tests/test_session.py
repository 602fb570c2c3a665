"""The work folder: taken from spark.checkpoint.dir when set, private and stable otherwise."""

from __future__ import annotations

from reelstats import session


class _FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _FakeContext:
    master = "local[1]"
    applicationId = "app-test-unset"

    def __init__(self):
        self.checkpoint_dirs = []

    def getConf(self):
        return _FakeConf({})

    def setCheckpointDir(self, path):
        self.checkpoint_dirs.append(path)


class _FakeSession:
    """Stands in for a session started without spark.checkpoint.dir."""

    def __init__(self):
        self.conf = _FakeConf({})
        self.sparkContext = _FakeContext()


def test_configured_folder_is_used(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.work_root(spark) == configured.rstrip("/")
    assert session.fresh_dir(spark, "x").startswith(configured.rstrip("/") + "/x-")


def test_unset_folder_is_private_and_stable():
    fake = _FakeSession()
    first = session.work_root(fake)
    assert session.work_root(fake) == first
    assert fake.sparkContext.checkpoint_dirs == [f"{first}/rdd-checkpoints"]


def test_cluster_settings_scale_with_input():
    small = session.cluster_settings(10 * 1024**3)
    big = session.cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == str(session.MIN_SHUFFLE_PARTITIONS)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // session.PARTITION_BYTES)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.sql.files.maxPartitionBytes"] == str(session.PARTITION_BYTES)


def test_cluster_settings_build_a_session_config(spark):
    from pyspark import SparkConf

    conf = SparkConf(loadDefaults=False).setAll(list(session.cluster_settings(1024**4).items()))
    assert conf.get("spark.sql.session.timeZone") == "UTC"
