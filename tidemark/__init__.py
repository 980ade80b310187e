"""Master-data reconciliation and identity analytics on Spark.

The package re-keys ledgers through an account crosswalk, links address
records across systems, turns directory exports into staff, roster and group
tables, and audits logins and database users over many servers.  Every job is
a function from DataFrames to DataFrames built from Spark's own operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
