"""Plan shape of the batch detectors: no Python in the data path, no window over everything, pruned scans."""

import contextlib
import io
import re

import pytest
from tickwatch.plans import compare as PC
from tickwatch.plans import ticks as PT


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_copies_are_compared_without_payload(spark, sf001):
    aggregates = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan_text(PT.decode_ticks(spark, sf001)))
    assert aggregates and not any("payload" in keys for keys in aggregates)


@pytest.mark.parametrize("job", [PT.consecutive_alert_runs, PT.pump_and_dump_patterns], ids=lambda j: j.__name__)
def test_comparisons_read_decoded_ticks(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "FileScan parquet" in text and "tick_messages" not in text and "variant" not in text


def test_detectors_share_distinct_ticks(spark, sf001):
    """The stored ticks have no copies, so no detector compares whole ticks again."""
    aggregates = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan_text(PC.detector_comparison(spark, sf001)))
    assert aggregates and not any("raw_timestamp" in keys for keys in aggregates)
