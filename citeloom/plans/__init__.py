"""Batch jobs: entry points that take directory paths, chain the operators and write the results."""
