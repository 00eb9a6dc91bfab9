"""End-to-end jobs that compose the operators: load, export, ingest, stop updates and the SQL interface."""
