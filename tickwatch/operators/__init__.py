"""Relational building blocks shared by the jobs.

* ``ticks``    - decode a message log into ticks; per-tick change and alert.
* ``sequence`` - previous row and running maximum per key, split by ordered bucket.
* ``batches``  - micro-batch membership from a consumer's offset log; per-batch observations and watermarks.
* ``windows``  - exact tumbling-window averages, running averages per batch, window comparisons.
* ``runs``     - streaks of consecutive alerting ticks.
* ``ranking``  - consecutive positions over a total order.
* ``joins``    - broadcast of a dimension table behind a size check.
"""
