"""Shop data marts, data quality checks, change analysis and cross-project lineage on Spark."""

__version__ = "0.1.0"
