"""Football match analytics on Spark.

From a player roster, team list, match headers and on-pitch events (archived
tables or a live JSON feed) the package computes per-player pass, duel,
free-kick and shot metrics, match contribution and performance, ratings that
evolve match by match, career profiles and chemistry between players.

Every step is a DataFrame-to-DataFrame function built from Spark's own
operators, so batch jobs and the streaming job share the same logic.
"""

__all__ = ["schemas"]
