"""Readers for the raw reply tables and writers for the job outputs."""
