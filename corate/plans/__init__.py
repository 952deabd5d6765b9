"""Spark plan utilities for handling data skew, reusing results and tolerating executor loss."""
