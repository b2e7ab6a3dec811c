"""kissa: Spark jobs for the operations data of a chain of campus cafe stores.

The package cleans raw store feeds (drink orders, event reservations, hosted
events, staff shift reports, completed views, brochure requests and targets)
into published tables, and derives daily and monthly store marts, per-person
profiles, per-store report exports and period-close checks.  Every job is a
function from DataFrames to a DataFrame, so Spark plans and runs it at scale.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming", "jobs"]
