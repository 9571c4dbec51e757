"""nordscreen: a Spark engine for screening listed companies on their fundamentals.

The library turns landed listing files and pages, key-ratio CSV exports, annual
statement payloads (JSON holding HTML) and daily price deliveries into one
company-by-year panel, then adds valuation ratios, nine Piotroski-style signals,
the score and two sort keys, for every company at once.

Every step is a ``DataFrame -> DataFrame`` function; the entry points in
:mod:`nordscreen.plans.jobs` read the landing tables from a directory.
"""

__version__ = "0.1.0"
