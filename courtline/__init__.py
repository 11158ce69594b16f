"""courtline: team-season features, win-count modelling and scoring monitors on Spark.

The package turns four relational source tables (conferences, teams, players and
player season stats) into feature tables, trains and scores a linear win-count
model, merges change requests in bulk or as a stream, and computes request
rates and latency quantiles from prediction logs. Every step is a DataFrame
plan; nothing collects data rows to the driver.
"""

__all__ = ["session", "tables"]
