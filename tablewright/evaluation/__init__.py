"""Model evaluation on holdout or logged predictions."""
