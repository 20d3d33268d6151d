"""truckwise: cost-aware air-system inspection analytics on Spark DataFrames.

The package profiles wide, gappy sensor tables, plans imputations, prunes
correlated features, projects principal components, trains and tunes
cost-weighted boosted trees with MLlib, sweeps decision thresholds for the
cheapest inspection policy and projects maintenance cost trends.

Layout:
    sources/    readers and writers for the sensor, fleet and ledger tables
    functions/  column expressions shared by every operator
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a folder of tables
    streaming/  incremental ingest and alerting with Structured Streaming
"""

__version__ = "0.1.0"
