"""DataFrame -> DataFrame operators of the season pipeline."""
