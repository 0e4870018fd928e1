"""shoplens: shopper event-log analytics on Apache Spark.

The library turns a log of shopper interactions (views, cart additions,
purchases) into reports: data-quality audits, conversion funnels,
time-of-day and brand revenue breakdowns, recency/frequency/monetary
buyer segments, and a purchase-propensity random forest with its
evaluation.  Every report is a lazy Spark ``DataFrame`` built from
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before each shuffle.

Layout:

* ``shoplens.sources``   - table readers, the landed-CSV parser, report writers
* ``shoplens.functions`` - column expressions (dayparts, price bands, rates, money)
* ``shoplens.operators`` - DataFrame -> DataFrame reports
* ``shoplens.plans``     - runnable jobs and the named queries over a table folder
* ``shoplens.streaming`` - Structured Streaming versions of the ingest and counters
"""

__version__ = "0.1.0"
