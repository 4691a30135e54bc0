"""Table readers, landed-line parsers, ingest jobs, sinks and the table generator."""
