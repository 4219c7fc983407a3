"""Models fitted with ``pyspark.ml`` and their evaluation metrics."""
