"""tickwatch: detect significant moves in keyed price series with Spark.

Price ticks arrive as JSON messages in a partitioned message log. The library
decodes and validates them, compares each symbol's price from tick to tick,
from micro-batch to micro-batch or across tumbling-window averages, raises an
alert when the relative change reaches a threshold, and turns the alerts into
feeds, counts and display reports. Every step is a DataFrame -> DataFrame
function, so the same rules run over stored tables and Structured Streaming.

Sub-packages:

* ``sources``   - readers and writers for message logs, tables and files.
* ``functions`` - column expressions: JSON decoding, number and time parsing,
  display formatting.
* ``operators`` - reusable relational building blocks: skew-safe previous-row
  lookup, offset-to-batch assignment, window averages, threshold rule, top-k.
* ``plans``     - the named jobs and reports built from those blocks.
* ``streaming`` - continuous versions of the detectors with durable state.
"""

DEFAULT_THRESHOLD = 0.05
DEFAULT_WINDOW = "5 seconds"
DEFAULT_WATERMARK = "2 seconds"
