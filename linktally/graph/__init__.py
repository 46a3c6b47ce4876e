"""The bipartite referral graph, with an edge between each site and every DOI it has referred traffic to."""
