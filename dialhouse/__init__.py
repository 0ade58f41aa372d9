"""Contact-centre warehouse loads, checks and reports on Apache Spark."""

__version__ = "0.1.0"
