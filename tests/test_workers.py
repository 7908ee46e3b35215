"""Jobs with Python tasks must not need the package installed on executors: run one from a
process whose working directory is elsewhere and whose environment lacks the package."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
spark.sparkContext.setCheckpointDir({ckpt!r})
from salescope.plans import profiling, timeseries
from salescope.sources.tables import read_table
ol = read_table(spark, {root!r}, "order_lines")
print("ADF", timeseries.channel_stationarity_tests(ol).count())
print("Q", profiling.describe_numeric(ol.select("order_quantity")).first().p50)
"""


def test_python_tasks_run_outside_the_repository():
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO, root=root, ckpt=work)],
                         cwd=work, env=env, capture_output=True, text=True, timeout=600)
    assert "ADF" in out.stdout and "Q" in out.stdout, out.stderr[-3000:]
