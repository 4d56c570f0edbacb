"""Manufacturing MIS analytics on Spark.

Management reports over a garment maker's production, quality, order,
inventory, purchasing and workforce sheets, plus profiling, ingestion,
incremental loading and streaming jobs. Every operator is a plain function
that takes Spark DataFrames and returns a lazy DataFrame.
"""

__version__ = "0.1.0"
