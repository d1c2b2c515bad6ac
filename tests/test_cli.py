"""The command line runs a day's enrichment and its analysis into a given folder."""

from __future__ import annotations

from fleetspark.__main__ import main
from fleetspark.plans import inputs
from fleetspark.sources.segments import SegmentStore


def test_enrich_then_analyse(spark, small_dir, tmp_out):
    day = inputs.first_service_day(spark, small_dir).isoformat()
    main(["enrich-day", "--data", small_dir, "--out", tmp_out, "--day", day])
    store = SegmentStore(spark, f"{tmp_out}/segments")
    assert [d.isoformat() for d in store.complete_days()] == [day]
    main(["analyse-day", "--data", small_dir, "--out", tmp_out, "--day", day])
    assert SegmentStore(spark, f"{tmp_out}/segments").completions().count() == 1
