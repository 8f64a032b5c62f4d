"""Batch jobs that build and maintain the lake. Each takes paths and is safe to rerun."""
