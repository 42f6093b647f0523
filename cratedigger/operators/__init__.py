"""DataFrame -> DataFrame operators: scoring, ranking, friend search, release picks, statistics."""
