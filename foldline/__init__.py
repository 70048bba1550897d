"""foldline: incremental learning on incident records with Spark.

The package decodes raw JSON feeds of incident records, derives calendar and
categorical features, profiles them, trains naive Bayes, SGD, passive-aggressive
and mini-batch k-means models batch by batch, stores versioned models, and
scores and evaluates new records. All row-level work runs on Spark executors
through DataFrames and Structured Streaming; only model parameters (bounded by
the number of classes or clusters) ever reach the Spark driver.
"""

__version__ = "0.1.0"
