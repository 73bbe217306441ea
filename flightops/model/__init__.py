"""Training, evaluating and persisting the cancellation classifier on Spark.

Rows stay distributed from parsing to fitting; only fitted state (vocabulary, scaling factors,
trees or the one split) is held on the driver, as in any MLlib model.
"""
