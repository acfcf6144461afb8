"""DataFrame-to-DataFrame steps: extract, names, graph, bulk, validate and lookup."""
