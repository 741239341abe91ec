"""Tests that a row group with hundreds of full pages can be read on a small heap in a user-created SparkSession."""

import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendloom.sources.tables import SCHEMAS
from tests import samples

PAGES = 400
JOB = """
import sys
from pyspark.sql import SparkSession
from spendloom.catalog import QUERIES

settings = {"spark.driver.memory": "2g", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
print(*(QUERIES[name](spark, sys.argv[1]).count() for name in sys.argv[2:]))
"""


def test_full_pages_are_read_within_memory_limit(tmp_path):
    # Use a few large records to build a 2 MB page that is quick to parse.
    body = samples.page(
        *(
            samples.record(f"Brand {number}", outlier_flag_2018="1" * 200_000)
            for number in range(10)
        )
    )
    objects = [
        samples.landing_object(f"{page_number}.json", "")
        for page_number in range(PAGES)
    ]
    listing = samples.arrow_table(SCHEMAS["landed_files"], objects)
    bodies = pa.chunked_array([pa.array([body])] * PAGES)
    tables_dir = samples.write_tables(tmp_path)
    options = {"use_dictionary": False, "write_batch_size": 1, "compression": "zstd"}
    pq.write_table(
        listing.set_column(3, "body", bodies),
        tmp_path / "landed_files.parquet",
        **options,
    )

    command = [
        sys.executable,
        "-c",
        JOB,
        tables_dir,
        "duplicate_pages",
        "landed_page_scan",
        "spending_first_load",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split() == [
        str(PAGES - 1),
        str(10 * PAGES),
        "50",
    ], result.stderr[-2000:]
