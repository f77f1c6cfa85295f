"""Structured Streaming jobs: Bronze landing, Silver upserts and continuously
maintained reports, with no lateness cutoff and restart from saved progress."""
