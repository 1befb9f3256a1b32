"""Regional vegetation health timelines, baselines and drought analytics on Apache Spark."""

__version__ = "0.1.0"
