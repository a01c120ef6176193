"""Spark ML models that impute missing schedule data or validate the routing rules against actual practice."""
