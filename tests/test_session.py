"""Sessions without any configuration run the jobs too."""

from __future__ import annotations

import os
import subprocess
import sys

PROGRAM = """
import sys
from rostrum.plans.motions import build_motions
from rostrum.session import local_session, table_root

spark = local_session(cores=2, shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert build_motions(spark, sys.argv[1]).count() > 0
assert table_root(spark) == table_root(spark)
"""


def test_a_session_without_a_checkpoint_folder_gets_one(tmp_path, sf001):
    environment = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", PROGRAM, sf001], env=environment, check=True, timeout=300)
