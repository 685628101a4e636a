"""claimguard: claims-risk analytics on Spark.

Scores insurance claims against fraud rules, flags and audits them, checks the
stored tables against their declared constraints, and builds the reports and
dashboard datasets that investigators and managers read. Every operator is a
DataFrame-in, DataFrame-out function built from Spark's own expressions.
"""

from claimguard.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
