"""Supervised fraud scoring and unsupervised anomaly scoring for transactions."""
