"""Extract, load, audit and analyse blockchain token transfers with Spark."""

__version__ = "0.1.0"
