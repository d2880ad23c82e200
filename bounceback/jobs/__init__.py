"""Batch jobs that read from input paths, write to output paths and log a run summary."""
