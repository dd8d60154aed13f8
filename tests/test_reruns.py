"""Jobs that write tables depend only on their input folder, however often they run."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tallystream.plans import bursts, lexicon, requests, sheets

JOBS = [
    bursts.run_burst_click_export,
    bursts.run_dedup_ticks,
    lexicon.run_load_lexicon,
    lexicon.run_merge_lexicon,
    requests.run_ingest_sms_requests,
    sheets.run_sheet_to_json,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_runs_do_not_touch_each_other(spark, data_dir, job):
    folders = [os.path.join(data_dir, name) for name in ("odd", "sf0.001", "sf0.001")]
    if not os.path.isdir(folders[0]):
        pytest.skip("needs the table folders odd and sf0.001")
    results = [job(spark, folder) for folder in folders]
    rows = [Counter(map(str, r.collect())) for r in results]
    assert rows[1] == rows[2] and rows[0] != rows[1]
    spark.catalog.clearCache()
    again = job(spark, folders[0])
    assert Counter(map(str, again.collect())) == rows[0] == Counter(map(str, results[0].collect()))
