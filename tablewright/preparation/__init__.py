"""Data preparation steps that are fitted on one DataFrame and can be applied to others."""
