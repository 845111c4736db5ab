"""Spark-native retail lakehouse: landing files to bronze, silver and gold tables,
a live order stream, leak-free churn features and an MLlib churn model whose scores
are merged into an operational CRM table.

Every job is a composition of DataFrame operations, so Catalyst plans it and the
work is spread over the cluster; paths, clocks and thresholds are arguments.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "ml"]
