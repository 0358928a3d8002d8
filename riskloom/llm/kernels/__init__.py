"""Kernels that process a single batch or block of rows within a Spark task."""
