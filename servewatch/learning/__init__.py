"""Fit small per-endpoint or per-feature models in one job, using Spark for distribution and NumPy for linear algebra."""
