"""Scalar functions implemented as native column expressions."""
