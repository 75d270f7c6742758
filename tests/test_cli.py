"""The command line runs a job end to end in its own process."""

import os
import subprocess
import sys
import tempfile


def test_run_all_from_the_command_line(data_dir):
    out = tempfile.mkdtemp(prefix="kvtally-cli-") + "/out"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    proc = subprocess.run(
        [sys.executable, "-m", "kvtally", "run-all", "--tables", f"{data_dir}/sf0.001",
         "--out", out, "--master", "local[2]"],
        cwd=repo, capture_output=True, text=True, timeout=600)
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert "run-all:" in proc.stdout
    folders = set(os.listdir(out))
    assert "table_id=0" in folders and "table_id=1" in folders
