"""Churn analytics on Spark: bronze, silver and gold customer tables, churn
reports and a logistic churn model, written as DataFrame jobs."""
