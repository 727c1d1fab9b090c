"""A bank-card warehouse on Spark: daily loads, dimension history and fraud reporting."""
