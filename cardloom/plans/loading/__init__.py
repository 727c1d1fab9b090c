"""Jobs that load extracts into the warehouse."""
