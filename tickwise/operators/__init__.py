"""DataFrame -> DataFrame operators of the market-signal workload."""
