"""Detector training on Spark: isolation forests and random-forest feature importance."""
