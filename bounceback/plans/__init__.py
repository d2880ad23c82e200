"""DataFrame transformations that build the cohort and its features."""
