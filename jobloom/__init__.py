"""Job-posting collection, cleaning and market analytics as Spark jobs."""

__version__ = "0.1.0"
