"""Structured Streaming jobs: continuous ingest into three exactly-once file
sinks, and the daily model table kept current from the landed tables."""
