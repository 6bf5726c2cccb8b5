"""Rating analytics on Spark: load, profile, split, model, evaluate and serve movie ratings."""

__version__ = "0.1.0"
