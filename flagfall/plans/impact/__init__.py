"""Causal estimates of the toll's effect on demand, revenue and trip patterns."""
