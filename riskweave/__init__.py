"""riskweave: fraud scoring of payment transactions on Apache Spark.

The library turns labelled payment history into a balanced, featurised
training set, fits and evaluates a random-forest pipeline, and scores
transactions arriving as JSON messages, on tables and on Structured
Streaming, with one set of DataFrame functions for training and serving.
"""

__version__ = "0.1.0"
