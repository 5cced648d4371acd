"""A job runs in a plain local session, which has no shared folder set."""

import os
import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from tillbook.plans.forms import i9_form_run
from tillbook.session import shared_dir
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("forms", i9_form_run(spark, sys.argv[1]).count(), shared_dir(spark) == shared_dir(spark))
"""


def test_a_session_without_a_checkpoint_folder(sf001, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # An empty configuration folder keeps defaults of this machine out.
    env = {**os.environ, "SPARK_CONF_DIR": scratch, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", JOB, sf001], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    name, count, stable = done.stdout.split()[-3:]
    assert name == "forms" and int(count) > 0 and stable == "True"
