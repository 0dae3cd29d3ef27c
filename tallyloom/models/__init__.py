"""Models fitted either from sufficient statistics aggregated in Spark or directly with ``pyspark.ml``."""
