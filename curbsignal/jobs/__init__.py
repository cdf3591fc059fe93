"""Batch jobs. Each runs a plan, writes its results and reports its metrics."""
