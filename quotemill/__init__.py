"""Daily exchange rates, spreads and their quality checks, built from JSON feeds on Spark."""

__version__ = "0.1.0"
