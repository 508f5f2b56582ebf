"""Data sources and sinks: topics, append-only logs, snapshot tables and replays."""
