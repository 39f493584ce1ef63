"""Batch jobs that read a source and write tables to an output directory."""
