"""riskweave: incident-risk analytics on Spark.

Cleans raw incident records, rolls them up into a weighted per-country
safety index with risk bands, and answers the reporting queries a risk
dashboard needs (rankings, headline figures, map codes, exports), in batch
and as Structured Streaming jobs.  Every operator is a DataFrame function
built from Spark's own expressions, so Catalyst plans and optimizes it.
"""

__version__ = "0.1.0"
