"""The per-batch job reads the log in its recorded batches and can stop after any of them. All ticks are made up."""

import random
from pyspark.sql import functions as F
from tickwatch.sources.recorded import BatchNumbers

COLUMNS = ["symbol", "batch_id", "previous_batch_id", "event_time", "current_price", "previous_price", "change_percent"]


def test_positions_are_batch_numbers():
    source = BatchNumbers(upto=4, each=2)
    at_, seen = source.initialOffset(), []
    for _ in range(4):
        rows, at_ = source.read(at_)
        seen.append([n for (n,) in rows])
    assert seen == [[0, 1], [2, 3], [4], []] and at_ == {"next_batch": 5}
