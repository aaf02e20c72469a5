"""Shared utilities for running jobs efficiently on a cluster: scratch tables, skew handling and ordering."""
