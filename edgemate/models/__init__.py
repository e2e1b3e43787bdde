"""Statistical models of graphs and their matchings."""
