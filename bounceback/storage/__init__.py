"""Storage for final outputs, intermediate results and tables that support upserts."""
