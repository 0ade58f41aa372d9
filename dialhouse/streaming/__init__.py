"""Streaming jobs that process files as they arrive and persist their progress across restarts."""
