"""Models of failure and of normal operation, trained on Spark."""
