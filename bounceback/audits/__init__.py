"""Reports that validate the assumptions behind the cohort and feature definitions and profile their output."""
