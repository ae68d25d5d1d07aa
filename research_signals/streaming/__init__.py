"""Structured Streaming jobs: continuous ingestion, deduplication, alerts and
running aggregates. Every job keeps its progress and state in a checkpoint
folder, so a stopped job resumes where it stopped without losing or
double-counting rows."""
