"""Anomaly detection models that catch data issues missed by rule-based checks."""
