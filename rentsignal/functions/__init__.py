"""Column expressions used by the feature jobs."""
