"""Landing files keep their lines in order when the sort before the writer spills.

Spilling is forced by a setting that only a new session takes, hence a process of its own.
"""

from __future__ import annotations

import subprocess
import sys
import tempfile
from pathlib import Path

SCRIPT = """
import sys
from pyspark.sql import SparkSession, functions as F
from streamlytics.sources.files import write_line_files

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2")
         .config("spark.shuffle.spill.numElementsForceSpillThreshold", "100").getOrCreate())
lines = spark.range(9000).select(
    F.when(F.rand() >= 0, F.concat(F.lit("f"), F.col("id") % 3)).alias("file_name"),  # may be null
    (-F.col("id")).alias("seq"),
    F.col("id").cast("string").alias("line"))
write_line_files(lines, sys.argv[1])
"""


def test_lines_stay_in_order_when_the_sort_spills():
    folder = Path(tempfile.mkdtemp(prefix="streamlytics-spill-")) / "landing"
    subprocess.run([sys.executable, "-c", SCRIPT, str(folder)], check=True, timeout=300,
                   cwd=Path(__file__).parents[1], capture_output=True)
    for number in range(3):
        (part,) = (folder / f"file_name=f{number}").glob("part-*")
        assert list(map(int, part.read_text().split())) == list(range(8997 + number, -1, -3))
