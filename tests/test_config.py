"""The shared work folder of a session."""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

PROBE = """
from pitwall.config import build_session, shared_dir
spark = build_session("local[1]")
a, b = shared_dir(spark), shared_dir(spark)
assert a == b, (a, b)
assert spark.range(5).checkpoint(eager=True).count() == 5
print(a)
"""


def test_local_session_without_a_checkpoint_setting_gets_one_private_folder():
    # An empty Spark config folder: no spark-defaults, so no spark.checkpoint.dir.
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="conf-"),
               PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run([sys.executable, "-c", PROBE], env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    folder = out.stdout.strip().splitlines()[-1]
    assert os.path.isdir(folder) and os.path.isdir(os.path.join(folder, "rdd-checkpoints"))
