"""sellthrough: multi-channel retail sales, purchase and inventory analytics on Spark.

Channel exports (sales, stock, purchase and settlement files laid out differently by every
retailer) are profiled, cleaned and merged into one fact table; the jobs in this package then
compute KPIs, current stock, anomalies, period comparisons, run-rate forecasts, deal-pipeline
summaries and report tables from it.  Every operator is a ``DataFrame -> DataFrame`` function
so Catalyst plans the whole job; ``sellthrough.plans.jobs`` wires them to stored tables.
"""

__version__ = "0.1.0"
