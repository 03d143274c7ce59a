"""bizlens: business analytics for retail data on Apache Spark.

Operators take and return Spark DataFrames. They ingest and clean uploaded
spreadsheets, store the four business tables (sales lines, stock, expense
ledger, customers) and compute KPIs, breakdowns, restock plans, RFM customer
segments, many-series forecasts, anomaly flags, what-if projections, insights
and report tables.
"""

__version__ = "0.1.0"
