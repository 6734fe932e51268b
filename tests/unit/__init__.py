"""Unit tests for functions, operators and stores, using small datasets."""
