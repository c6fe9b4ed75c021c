"""Strongroom: a payment warehouse on Apache Spark that loads source files into a Data Vault and a daily mart."""

__version__ = "0.1.0"
