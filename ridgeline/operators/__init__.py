"""DataFrame-to-DataFrame operators: aggregates, joins, dedup, graph, similarity, ML."""
