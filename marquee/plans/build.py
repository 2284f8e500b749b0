"""Building the catalogue from the three delivered files, in load order.

Credits first, then ratings, then titles: the title refresh only touches movies
that exist, so it comes last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.catalog import Catalog
from marquee.operators.credits import CreditsLoad, load_credits
from marquee.operators.ratings import RatingsLoad, load_ratings
from marquee.operators.titles import TitlesRefresh, TitleTooLongError, refresh_titles
from marquee.sources import tables


@dataclass(frozen=True)
class Build:
    """Every stage of one build, kept so reports can reuse its plans."""
    credits: CreditsLoad
    ratings: RatingsLoad
    titles: TitlesRefresh | None
    catalog: Catalog
    credits_input: DataFrame
    ratings_input: DataFrame
    metadata_input: DataFrame


def build_from_frames(spark: SparkSession, credits: DataFrame, ratings: DataFrame, metadata: DataFrame,
                      start: Catalog | None = None, parsed_text: DataFrame | None = None) -> Build:
    """Plan the three loads over the given inputs (nothing runs but the title check).

    A refresh that would store an over-long title changes nothing, as the
    all-or-nothing rule asks; the catalogue then keeps the ratings load's titles.
    """
    catalog = start if start is not None else Catalog.empty(spark)
    c = load_credits(credits, catalog, parsed_text)
    r = load_ratings(ratings, c.catalog)
    try:
        t = refresh_titles(metadata, r.catalog)
        final = t.catalog
    except TitleTooLongError:
        t = None
        final = r.catalog
    return Build(c, r, t, final, credits, ratings, metadata)


def build_from_dir(spark: SparkSession, source_dir: str) -> Build:
    """Plan the build over ``<source_dir>/movie_{credits,ratings,metadata}.parquet``."""
    return build_from_frames(spark, tables.read_credits(spark, source_dir), tables.read_ratings(spark, source_dir),
                             tables.read_metadata(spark, source_dir))
