"""Staging layer: converts raw logs to typed, cleaned rows through full or incremental loads."""
