"""ML models trained on the facts. All training runs on Spark; only a few coefficients or centroids are collected."""
