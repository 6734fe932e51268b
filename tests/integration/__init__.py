"""End-to-end tests for jobs, loads and streams."""
