"""The deduplicated flight table reports how many repeated lines it removed."""

import json

from flightlens.plans import ingest
from flightlens.plans.common import flights, shared_root


def test_removed_repeats_are_counted(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    kept = ingest.flight_line_dedup(spark, tables).count()
    lines = flights(spark, tables).count()
    written = spark.read.text(f"{shared_root(spark)}/flightlens/runs/flight_line_dedup/*/stats").collect()
    assert {"lines": lines, "unique_lines": kept, "repeats_removed": lines - kept} in [json.loads(r.value) for r in written]
    assert kept < lines
