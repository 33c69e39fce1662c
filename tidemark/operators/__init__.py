"""DataFrame operators: parsers, aggregates, ranking, joins, keyed scans,
lateness, leaderboards, next-greater distance and document functions."""
