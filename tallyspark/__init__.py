"""tallyspark: sales and exchange-rate reporting as Spark jobs.

The package turns an order book (categories, products, customers, order
headers, order lines) and landed USD exchange-rate responses into reports:
revenue by category, top customers, delayed shipments, day-over-day rate
reports with pegs and as-of lookups, error records, run summaries, CSV
exports and streaming versions of the same jobs.

Every report is a function from DataFrames to a DataFrame, built from
DataFrame and Spark SQL operations so that Catalyst plans it and the work
is spread over the cluster. Modules:

- ``sources``   declared schemas, table loading, payload parsing and sinks
- ``functions`` column builders (money, dates, rate arithmetic, rendering)
- ``operators`` reusable relational building blocks (latest-per-key,
  as-of calendar, bounded lookups, top-n per group)
- ``plans``     the reports themselves
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
