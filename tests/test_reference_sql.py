"""Each job against its plain-SQL restatement, over the delivered tables."""

import pytest

from marquee.operators import  credits, queries, ratings, search, titles
from marquee.plans import jobs
from tests.compare import duckdb_rows, same_bag, spark_rows

RAW = ["movie_credits", "movie_ratings", "movie_metadata", "email_changes", "rating_changes"]


def test_refresh_titles_matches_sql(spark, data_root):
    """The refresh as a whole (at sf0.01 no winning title is over-long, so it applies)."""
    source = f"{data_root}/sf0.01"
    names, want = duckdb_rows(titles.REFRESH_TITLES_SQL, source, RAW)
    df = jobs.refresh_titles(spark, source)
    assert df.columns == names and same_bag(spark_rows(df), want)
