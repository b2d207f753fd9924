"""DataFrame -> DataFrame operators of the churn workload."""
