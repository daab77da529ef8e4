"""Approximate aggregations with bounded memory and documented error bounds."""
