"""DataFrame operators of the retest analysis."""
