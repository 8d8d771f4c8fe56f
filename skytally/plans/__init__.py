"""Batch jobs that read from input paths, apply operators and write to output paths."""
