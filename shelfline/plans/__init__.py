"""End-to-end jobs with their inputs and outputs: initial load, refresh, trending."""
