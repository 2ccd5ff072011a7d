"""Batch jobs that transform raw sheets into the unified and scored order tables."""
