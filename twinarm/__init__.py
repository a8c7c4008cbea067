"""Load, audit and analyse two-arm web experiments on Spark."""

__version__ = "0.1.0"
