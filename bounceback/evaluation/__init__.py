"""Evaluation and calibration of risk scores from this library's models or from external tools."""
