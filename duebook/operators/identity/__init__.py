"""The identity graph: accounts are linked when they share an identifier.

The graph is stored as bipartite (account, identifier) edges rather than account pairs. An
identifier shared by a million accounts therefore takes only a million rows, and each hop is one
aggregation and one join.
"""
