"""Data quality jobs: constraint validation and feed profiling."""
