"""Readmission risk models: splitting, encoding, fitting, calibrating, explaining and scoring."""
