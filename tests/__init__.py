"""Test suite. All names, documents and accounts are synthetic."""
