"""Column expressions for local time arithmetic, null-safe statistics, JSON parsing and planar geometry."""
