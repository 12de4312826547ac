"""What normalization and replays spend on every row."""

from __future__ import annotations

from tripledger import config
from tripledger.plans import sources


def test_normalization_runs_in_methods_that_the_jvm_compiles(spark, small_dir):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    sources.normalize_trips(spark, small_dir)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
