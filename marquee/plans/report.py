"""The load report: what the three loads read, skipped, added and matched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.credits import unparsable, with_movie_id
from marquee.operators.titles import clean_metadata, dedup_keep_first, update_titles
from marquee.plans.build import Build

METRICS = [
    "credits_rows_read", "credits_rows_skipped", "cast_cells_unparsable", "crew_cells_unparsable",
    "cast_rows_loaded", "crew_rows_loaded", "members_rejected", "ratings_rows_read", "ratings_movies_distinct",
    "ratings_movies_missing", "ratings_users_distinct", "metadata_rows_read", "metadata_rows_valid",
    "metadata_ids_unique", "titles_matched",
]


def _row(df: DataFrame, **metrics) -> DataFrame:
    """One aggregate pass over ``df`` producing (metric, value) rows."""
    agg = df.agg(*[expr.cast("long").alias(name) for name, expr in metrics.items()])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
                                          for n in metrics])).alias("m")).select("m.*")


def load_report(spark: SparkSession, build: Build, parsed_text: DataFrame,
                written: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per metric of a build onto an empty catalogue; every metric present, zeros included.

    ``written`` may give the tables the build wrote (movie_cast, crew,
    member_rejects, users, ratings, and the movies after the credits and after
    the ratings load).  The counts then come from those tables: row counts of
    Parquet files are read from their footers, so the report does not scan the
    delivered ratings again.
    """
    c = build.credits
    w = written or {}
    parts = [
        _row(with_movie_id(build.credits_input), credits_rows_read=F.count(F.lit(1)),
             credits_rows_skipped=F.count_if(F.col("movie_id").isNull())),
        _row(parsed_text.select(unparsable("cast").alias("cast"), unparsable("crew").alias("crew")),
             cast_cells_unparsable=F.count_if("cast"), crew_cells_unparsable=F.count_if("crew")),
        _row(w.get("movie_cast", c.cast_rows), cast_rows_loaded=F.count(F.lit(1))),
        _row(w.get("crew", c.crew_rows), crew_rows_loaded=F.count(F.lit(1))),
        _row(w.get("member_rejects", c.member_rejects), members_rejected=F.count(F.lit(1))),
        _row(build.metadata_input, metadata_rows_read=F.count(F.lit(1))),
    ]
    if "ratings" in w:
        parts += [
            _row(w["ratings"], ratings_rows_read=F.count(F.lit(1))),
            _row(w["ratings"].select("movie_id").distinct(), ratings_movies_distinct=F.count(F.lit(1))),
            _row(w["users"], ratings_users_distinct=F.count(F.lit(1))),
            _row(w["ratings_movies"].join(w["credits_movies"], "id", "left_anti"),
                 ratings_movies_missing=F.count(F.lit(1))),
        ]
    else:
        parts += [
            _row(build.ratings_input, ratings_rows_read=F.count(F.lit(1)),
                 ratings_movies_distinct=F.count_distinct("movieId"),
                 ratings_users_distinct=F.count_distinct("userId")),
            _row(build.ratings.missing_movies, ratings_movies_missing=F.count(F.lit(1))),
        ]
    clean = clean_metadata(build.metadata_input)
    winners = dedup_keep_first(clean)
    parts += [_row(clean, metadata_rows_valid=F.count(F.lit(1))),
              _row(winners, metadata_ids_unique=F.count(F.lit(1)))]
    if build.titles is not None:
        movies = w.get("ratings_movies", build.ratings.catalog.movies)
        parts.append(_row(update_titles(movies, winners), titles_matched=F.count_if(F.col("matched"))))
    got = parts[0]
    for p in parts[1:]:
        got = got.unionByName(p)
    names = spark.createDataFrame([(m, i) for i, m in enumerate(METRICS)], "metric string, pos int")
    return names.join(got, "metric", "left").orderBy("pos").select(
        "metric", F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value"))
