"""Queries and jobs assembled from the sources and operators; each takes a
SparkSession and the paths it works on."""
