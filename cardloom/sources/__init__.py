"""Data sources and sinks: extract files, warehouse storage and report exports."""
