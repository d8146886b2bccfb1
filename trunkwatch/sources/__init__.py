"""Data sources and sinks: tables, folders, Kafka topics and CSV exports."""
