"""shelfshare: analytics and ledger jobs for a book exchange, built on Spark.

Members donate copies of titles, earn one point per copy and spend points to
reserve or take copies donated by others. The package loads and validates the
exchange's tables, builds denormalised views and reports, derives balances from
the copy ledger and applies rule-checked reservations, pickups and donations in
batches or as streams. Everything is expressed with DataFrames and Spark SQL so
that Catalyst plans it and the work is spread over the cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
