"""Composed jobs: the workload bundle, reports and the named queries."""
