"""cardwatch: card-transaction cleaning, star-schema staging, fraud modelling and
fraud reporting on Spark DataFrames, MLlib and Structured Streaming."""

__version__ = "0.1.0"
