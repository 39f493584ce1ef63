"""Readers and writers: input tables, CSV exports, the star-schema store and scratch space."""
