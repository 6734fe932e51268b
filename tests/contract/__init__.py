"""Contract tests for store and stage schemas and for job query plans."""
