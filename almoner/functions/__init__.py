"""Scalar expressions composed of Spark's built-in functions so that they run inside the JVM."""
