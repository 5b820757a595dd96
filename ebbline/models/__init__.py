"""Spark ML models for cases that fixed thresholds handle poorly."""
