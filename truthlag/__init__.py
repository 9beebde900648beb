"""Monitor a deployed classifier on Spark with delayed ground-truth labels."""

__version__ = "0.1.0"
