"""tempest: keyed event operators for sensor readings on Spark.

DataFrame in, DataFrame out. Every operator is a plain function that works on
batch DataFrames, and the streaming package runs the stateful ones as
Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
