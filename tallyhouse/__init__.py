"""tallyhouse: retail sales analytics as lazy Spark DataFrame transforms.

The library cleans raw shop transactions, enriches them with customer and
product attributes, and builds summary tables, marts, data-quality reports,
incremental loads and streaming views on top of them. Every transform takes
and returns DataFrames; only the job functions in :mod:`tallyhouse.jobs` and
:mod:`tallyhouse.cli` read or write storage.
"""

__version__ = "0.1.0"
