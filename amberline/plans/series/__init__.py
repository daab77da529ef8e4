"""Analyses of the stored minute and daily series. Points are deduplicated, keeping the latest fetch."""
