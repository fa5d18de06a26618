"""DataFrame operators of the workload job, one module per concern."""
