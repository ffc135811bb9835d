"""Tablewright: prepare dirty tables and compare supervised models on Spark."""

__version__ = "0.1.0"
