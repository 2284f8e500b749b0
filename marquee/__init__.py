"""marquee: a film catalogue and audience-ratings engine on Spark.

The package loads three delivered files (credits, ratings, metadata) into five
typed tables (movies, movie_cast, crew, users, ratings), answers the catalogue's
queries over them, applies change logs in bulk or as streams, and reports data
quality.  Everything is expressed with DataFrames so Catalyst plans each job and
the work scales with the cluster.
"""

from marquee.catalog import Catalog

__all__ = ["Catalog"]
