"""Work-order analytics for field crews, on Apache Spark."""

__version__ = "0.1.0"
