"""Hospital readmission cohorts, features, risk models and audits on Apache Spark."""

__version__ = "0.1.0"
