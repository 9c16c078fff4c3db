"""Scans, sinks, poll-response parsing and the shared output folder."""
