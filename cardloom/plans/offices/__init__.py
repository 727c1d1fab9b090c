"""Jobs that ingest raw text files from branch offices into the warehouse."""
