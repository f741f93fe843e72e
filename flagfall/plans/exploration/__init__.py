"""Descriptive analyses of demand, revenue, routes and the toll area."""
