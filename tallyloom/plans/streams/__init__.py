"""Streaming jobs that read the directories listed under ``arriving`` in the data catalog."""
