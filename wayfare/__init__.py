"""wayfare: passenger travel analytics on Spark DataFrames.

Every analytic is a lazy function from DataFrames to a DataFrame, built from
Spark's own expressions so that Catalyst plans it and it runs unchanged on a
laptop or a cluster.  Only sinks, table writers and streaming jobs act.

Sub-packages:

* ``sources``   - readers and writers: Parquet tables, CSV files, landed lines,
  catalog tables, reports.
* ``functions`` - column expressions: CSV field splitting, strict parsing, run
  lengths over arrays, pair keys, date predicates.
* ``operators`` - the analytics: traffic counts, itineraries, companions,
  data quality, graphs, sketches and models.
* ``plans``     - multi-step jobs: the report suite, incremental loads and
  merges.
* ``streaming`` - Structured Streaming versions of the counts and loads.
"""

from wayfare.schemas import LEGS, LEGS_RECORD, PASSENGERS

__all__ = ["LEGS", "LEGS_RECORD", "PASSENGERS"]
