"""Multi-step batch jobs: ingest, full refresh, day-partition merge, end to end
and compaction."""
