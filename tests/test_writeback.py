"""Write-back jobs: a second incremental run finds nothing to do."""

from __future__ import annotations

import os
import tempfile

from wxframe.plans import features as feat
from wxframe.sources.tables import READING_COLUMNS, read_table, scan_readings, table_path


def test_second_incremental_run_finds_no_targets(spark, small_dir):
    readings = scan_readings(spark, small_dir)
    codes = read_table(spark, small_dir, "condition_codes")
    first = feat.enrich_unprocessed_job(spark, small_dir)
    targets = readings.where("is_processed = false").count()
    assert first.count() == targets > 0
    folder = tempfile.mkdtemp(prefix="writeback-")
    snapshot = feat.processed_snapshot(readings, codes)
    snapshot.select(*READING_COLUMNS).write.parquet(table_path(folder, "readings"))
    codes.write.parquet(table_path(folder, "condition_codes"))
    assert scan_readings(spark, folder).count() == readings.count()
    assert feat.enrich_unprocessed_job(spark, folder).count() == 0
    assert os.path.isdir(table_path(folder, "readings"))
