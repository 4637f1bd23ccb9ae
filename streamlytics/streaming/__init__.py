"""Structured Streaming jobs: per-key state, exactly-once sinks, row-by-row watermarks."""
