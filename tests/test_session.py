"""Work folders come from spark.checkpoint.dir; a local session without it still runs."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
from heatwave.session import checkpoint_root, new_work_dir
root = checkpoint_root(spark)
assert root == checkpoint_root(spark)
assert new_work_dir(spark, "x").startswith(root + "/heatwave-x-")
print("ROOT-OK")
"""


def test_local_session_without_checkpoint_setting():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="empty-conf-", dir="/tmp"))
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo)], env=env, capture_output=True,
                          text=True, timeout=300)
    assert "ROOT-OK" in done.stdout, done.stderr[-2000:]


def test_configured_checkpoint_dir_is_used(spark):
    from heatwave.session import checkpoint_root, new_work_dir

    root = checkpoint_root(spark)
    assert root.rstrip("/").endswith("checkpoints")
    assert new_work_dir(spark, "y") != new_work_dir(spark, "y")
