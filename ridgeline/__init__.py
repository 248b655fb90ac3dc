"""Analytics jobs on Spark: address linkage, keyed aggregates, text, graphs, similarity, ML and log streams."""
