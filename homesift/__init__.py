"""homesift: consolidate and analyse property listings from many portals on Spark.

The package turns fetched result pages and raw portal records into one clean,
merged listing table, finds the same property listed on several portals,
watches each portal's daily volume for sudden drops, and answers the search,
facet and summary questions a listings dashboard asks.

Every job is a plain DataFrame transformation; batch and streaming jobs share
the same column functions, so a record is cleaned the same way either way.
"""

__version__ = "0.1.0"
