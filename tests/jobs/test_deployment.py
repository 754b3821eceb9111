"""Test that jobs run when the package is importable only on the driver."""

import os
import subprocess
import sys
from pathlib import Path

import showtide

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from showtide.queries import collaborative, content
from showtide.session import build_session

spark = build_session(local_cores=2)
for analysis in (content.text_vector_neighbors_approx, collaborative.embedding_top_k_approx):
    assert analysis(spark, sys.argv[2]).count()
"""


def test_ann_searches_run_without_package_on_executors(made_up_tables, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(showtide.__file__).parents[1]),
        made_up_tables,
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
