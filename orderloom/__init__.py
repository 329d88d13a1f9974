"""Order and sales data jobs on Apache Spark: load, validate, train, publish and audit."""

__version__ = "0.1.0"
