"""Analyses of the raw request log. Redelivered requests are not deduplicated unless a job states otherwise."""
