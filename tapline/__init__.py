"""tapline: bronze, silver and gold jobs for brewery listings on Spark.

Raw pages of a paginated JSON API land in bronze, are conformed and cleaned
into silver, validated by a single-scan quality report and gate, and counted
into gold.  Run monitoring is an append-only event table with aggregates over
it.  Every operator takes and returns a DataFrame; jobs in ``tapline.plans``
compose them and ``tapline.streaming`` runs the incremental variants.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
