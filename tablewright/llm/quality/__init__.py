"""Document quality assessment using heuristic :mod:`.rules` or a trained :mod:`.classifier`."""
