"""Extract, load, transform and test a film catalog with PySpark."""

__version__ = "0.1.0"
