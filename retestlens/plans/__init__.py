"""Composed jobs and named queries."""
