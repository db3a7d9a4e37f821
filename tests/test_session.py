"""Scratch files live as long as the driver program."""

import os
import subprocess
import sys

PROGRAM = """
import sys
from litspark.session import build_session, materialize
spark = build_session("local[1]", conf={"spark.checkpoint.dir": sys.argv[1]})
df = materialize(spark.range(5), "numbers")
print("rows", df.count(), df.inputFiles()[0])
"""


def test_scratch_files_go_when_the_program_ends(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", PROGRAM, str(tmp_path)], capture_output=True, text=True, timeout=120,
                          env={**os.environ, "PYTHONPATH": root}, check=True)
    rows, count, file = done.stdout.split()[-3:]
    assert (rows, count) == ("rows", "5") and str(tmp_path) in file
    assert not [f for _, _, files in os.walk(tmp_path) for f in files]
