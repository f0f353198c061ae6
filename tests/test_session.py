import os
import subprocess
import sys

PLAIN_SESSION = """
from pyspark.sql import SparkSession
from shopfloor.session import stage_table
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
print(stage_table(spark.range(3), "numbers").count(), stage_table(spark.range(4), "numbers").count())
"""


def test_tables_are_staged_without_any_spark_settings(tmp_path):
    (tmp_path / "conf").mkdir()
    repository = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-c", PLAIN_SESSION], cwd=tmp_path, capture_output=True, text=True, timeout=300,
        env=os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": repository})
    assert done.returncode == 0, done.stderr
    assert done.stdout.split() == ["3", "4"]
