"""Fraud jobs: detection rules, the fraud report, additional fraud signals and rule tuning."""
