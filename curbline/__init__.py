"""Large-scale parking ticket analytics built on Apache Spark."""

__version__ = "0.1.0"
