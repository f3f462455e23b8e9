"""Structured Streaming jobs: incremental stages with checkpoints and windowed counts."""
