"""Exchange rates and retail prices on Spark: from fetched pages to versioned tables and reports."""

__version__ = "0.2.0"
