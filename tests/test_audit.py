"""The key audit over a star schema that a lake already holds."""

import os

from curbside.jobs import layers, quality

from helpers import spark_rows


def test_audit_reads_the_star_of_its_lake(spark, odd_dir, tmp_path):
    lake = str(tmp_path)
    assert layers.read_gold(spark, lake) is None
    first = spark_rows(quality.audit_keys(spark, odd_dir, lake))
    assert len(first) == 11
    written = os.stat(f"{lake}/lake/gold/fact_citation/_SUCCESS").st_mtime_ns
    # The feeds are not read again: a folder without any serves as well.
    assert spark_rows(quality.audit_keys(spark, str(tmp_path / "nothing"), lake)) == first
    assert os.stat(f"{lake}/lake/gold/fact_citation/_SUCCESS").st_mtime_ns == written
    os.remove(f"{lake}/lake/gold/dim_meter/_SUCCESS")  # as while the table is being written
    assert layers.read_gold(spark, lake) is None
