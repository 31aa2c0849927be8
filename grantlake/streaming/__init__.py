"""Structured Streaming jobs: the landing watcher and streamed search requests."""
