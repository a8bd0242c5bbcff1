"""Business analytics on Spark: data cleaning, statistical analysis and star schema exports."""

__version__ = "0.1.0"
