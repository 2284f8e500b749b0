"""Query jobs over a folder of delivered inputs.

Each job takes ``(spark, source_dir)``, reads the delivered Parquet tables in
that folder, plans the catalogue from them and answers one question with the
default parameters.  They are the command-line and scheduler entry points; the
operators they call take DataFrames and parameters directly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators import changes as ch
from marquee.operators import collaborators as co
from marquee.operators import credits as cr
from marquee.operators import graph as gr
from marquee.operators import learn as ml
from marquee.operators import names as nm
from marquee.operators import quality as qa
from marquee.operators import queries as q
from marquee.operators import ratings as ra
from marquee.operators import reports as rp
from marquee.operators import search as se
from marquee.operators import similar as si
from marquee.operators import sketches as sk
from marquee.operators import titles as ti
from marquee.plans import changes as pc
from marquee.plans import deliveries as dl
from marquee.plans import export as ex
from marquee.plans import store as st
from marquee.session import work_dir
from marquee.streaming import activity as ac
from marquee.streaming import changes as sc
from marquee.streaming import live
from marquee.streaming.batches import BatchTables, file_stream
from marquee.streaming.loads import (RATINGS_TABLES, credit_batch_tables, start_credits_load, start_ratings_load,
                                     stored_catalog, table_counts)
from marquee.sources import tables

DEFAULT_TITLE = "The Glass Orchard"
DEFAULT_PERSON = "Wren Halloway"
DEFAULT_SEARCHES = ("The Glass Orchard", "secret island letter", "winter wolf")


# Fixed queries over the built catalogue.

def top_rated_movies(spark: SparkSession, source_dir: str, min_ratings: int = 1000) -> DataFrame:
    return q.top_rated_movies(rated_movies_catalog(spark, source_dir), min_ratings)


def most_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.most_active_users(ratings_catalog(spark, source_dir))


def cast_of_movie(spark: SparkSession, source_dir: str, movie_title: str = DEFAULT_TITLE) -> DataFrame:
    return q.cast_of_movie(written_catalog(spark, source_dir), movie_title)


def director_of_movie(spark: SparkSession, source_dir: str, movie_title: str = DEFAULT_TITLE) -> DataFrame:
    return q.director_of_movie(written_catalog(spark, source_dir), movie_title)


def movies_by_actor(spark: SparkSession, source_dir: str, actor_name: str = DEFAULT_PERSON) -> DataFrame:
    return q.movies_by_actor(written_catalog(spark, source_dir), actor_name)


def movies_directed_by(spark: SparkSession, source_dir: str, actor_name: str = DEFAULT_PERSON) -> DataFrame:
    return q.movies_directed_by(written_catalog(spark, source_dir), actor_name)


def specific_rating(spark: SparkSession, source_dir: str, user_id: int = 1, movie_id: int = 1) -> DataFrame:
    return q.specific_rating(ratings_catalog(spark, source_dir), user_id, movie_id)


def parameterized_sql(spark: SparkSession, source_dir: str,
                      query: str = "SELECT title, count(*) AS num_rows FROM ratings JOIN movies "
                                   "ON movie_id = id WHERE rating >= :low GROUP BY title",
                      args=None) -> DataFrame:
    return q.parameterized_sql(spark, written_catalog(spark, source_dir), query,
                               args if args is not None else {"low": 4})



# Ingestion steps.

def filter_valid_movie_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.filter_valid_movie_ids(tables.read_credits(spark, source_dir))


def insert_placeholder_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    valid = cr.filter_valid_movie_ids(tables.read_credits(spark, source_dir))
    return cr.insert_placeholder_movies(Catalog.empty(spark).movies, valid)


def parse_credit_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.parse_credit_lists(cr.filter_valid_movie_ids(tables.read_credits(spark, source_dir)))


def explode_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.explode_cast(cr.parse_credit_text(cr.filter_valid_movie_ids(tables.read_credits(spark, source_dir))))


def explode_crew(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.explode_crew(cr.parse_credit_text(cr.filter_valid_movie_ids(tables.read_credits(spark, source_dir))))


def _rows_added(spark: SparkSession, counts: list[tuple[str, DataFrame]]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    names = spark.createDataFrame([(n,) for n, _ in counts], "table_name string")
    return names.join(out.groupBy("table_name").count(), "table_name", "left").select(
        "table_name", F.coalesce("count", F.lit(0)).cast("long").alias("rows_added"))


def load_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the credits stage of the written build added (onto an empty catalogue).

    The load writes the three tables and the quarantines of unreadable lines
    and oversize members. It reads neither ratings nor metadata.
    """
    added = credits_catalog(spark, source_dir)
    return _rows_added(spark, [(n, added.table(n)) for n in ("movies", "movie_cast", "crew")])


def yearly_rating_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.yearly_rating_activity(ratings_catalog(spark, source_dir).ratings)


def genre_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.genre_rating_summary(tables.read_metadata(spark, source_dir), rated_movies_catalog(spark, source_dir))


def _credits_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    valid = cr.filter_valid_movie_ids(tables.read_credits(spark, source_dir))
    return cr.insert_placeholder_movies(Catalog.empty(spark).movies, valid)


def find_missing_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return ra.find_missing_movies(tables.read_ratings(spark, source_dir), _credits_movies(spark, source_dir))


def backfill_missing_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = _credits_movies(spark, source_dir)
    missing = ra.find_missing_movies(tables.read_ratings(spark, source_dir), movies)
    return ra.backfill_missing_movies(movies, missing)


def derive_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return ra.derive_users(tables.read_ratings(spark, source_dir))


def insert_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return ra.insert_new_users(Catalog.empty(spark).users, ra.derive_users(tables.read_ratings(spark, source_dir)))


def append_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ra.append_ratings(Catalog.empty(spark).ratings, tables.read_ratings(spark, source_dir))


def load_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the ratings stage of the written build added after the credits stage."""
    written_catalog(spark, source_dir)
    root = catalog_root(spark, source_dir)
    before = st.stage_table(spark, root, "ids", "movies")
    movies = st.stage_table(spark, root, "ratings", "movies").join(before.select("id"), "id", "left_anti")
    return _rows_added(spark, [("movies", movies), ("users", st.stage_table(spark, root, "raters", "users")),
                               ("ratings", st.stage_table(spark, root, "raters", "ratings"))])


def clean_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.clean_metadata(tables.read_metadata(spark, source_dir))


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    return ti.dedup_keep_first(ti.clean_metadata(tables.read_metadata(spark, source_dir)))


def _stage(spark: SparkSession, source_dir: str, stage: str, name: str) -> DataFrame:
    """A table one stage of the written build committed (building it first if needed)."""
    written_catalog(spark, source_dir)
    return st.stage_table(spark, catalog_root(spark, source_dir), stage, name)


def update_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    winners = ti.dedup_keep_first(ti.clean_metadata(tables.read_metadata(spark, source_dir)))
    return ti.update_titles(_stage(spark, source_dir, "ratings", "movies"), winners)


def refresh_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies after the refresh (as the build wrote them); raises when a winning title is over-long."""
    winners = ti.dedup_keep_first(ti.clean_metadata(tables.read_metadata(spark, source_dir)))
    if not ti.oversize_winners(winners).isEmpty():
        raise ti.TitleTooLongError("a winning metadata title is longer than the title column allows")
    return _stage(spark, source_dir, "titles", "movies")


# Written catalogue and change logs.

_PUBLISHED: dict[str, Catalog] = {}


def input_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """A digest of the input files' paths, sizes and modification times.

    One listing job over those of the three inputs that are there; the binary-file
    source does not read file contents unless they are selected.
    """
    paths = f"{source_dir.rstrip('/')}/movie_{{credits,ratings,metadata}}.parquet"
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime").collect()
    parts = sorted(f"{r[0]}|{r[1]}|{r[2]}" for r in files)
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def catalog_root(spark: SparkSession, source_dir: str) -> str:
    """Where this application keeps the catalogue built from these inputs.

    Each application builds its own, as files may change without a new size or
    date, and so may the rules of a load. Within it, changed files get a new build.
    """
    application = spark.sparkContext.applicationId
    return f"{work_dir(spark)}/catalog-{application}-{input_fingerprint(spark, source_dir)}"


def written_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """The catalogue of build_catalog over these inputs, built (or resumed) once and read back.

    Query jobs read it as Parquet, so each answer costs one scan of the written
    tables rather than a rebuild from the delivered files.
    """
    root = catalog_root(spark, source_dir)
    if root not in _PUBLISHED:
        st.build_catalog(spark, tables.read_credits(spark, source_dir), tables.read_ratings(spark, source_dir),
                         tables.read_metadata(spark, source_dir), root)
        _PUBLISHED[root] = st.published_catalog(spark, root)
    return _PUBLISHED[root]


def credits_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """The tables of the credits load alone; the ratings and metadata are not read."""
    return st.build_credits(spark, tables.read_credits(spark, source_dir), catalog_root(spark, source_dir))


def ratings_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """The ratings and users alone; the credits and metadata are not read."""
    return st.build_raters(spark, tables.read_ratings(spark, source_dir), catalog_root(spark, source_dir))


def rated_movies_catalog(spark: SparkSession, source_dir: str) -> Catalog:
    """The finished movies, users and ratings alone; no cast or crew is parsed."""
    return st.build_rated_movies(spark, tables.read_credits(spark, source_dir), tables.read_ratings(spark, source_dir),
                                 tables.read_metadata(spark, source_dir), catalog_root(spark, source_dir))


def build_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    root = catalog_root(spark, source_dir)
    return st.build_catalog(spark, tables.read_credits(spark, source_dir), tables.read_ratings(spark, source_dir),
                            tables.read_metadata(spark, source_dir), root)


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    written_catalog(spark, source_dir)
    return st.published_report(spark, catalog_root(spark, source_dir))


def update_user_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose e-mail the change log sets, with the new value (the users table is rewritten)."""
    catalog = ratings_catalog(spark, source_dir)
    changes = tables.read_email_changes(spark, source_dir)
    pc.apply_email_changes(spark, catalog_root(spark, source_dir), catalog, changes)
    return ch.update_user_email(catalog.users, changes).applied


def user_by_id(spark: SparkSession, source_dir: str, user_id: int = 1) -> DataFrame:
    catalog = ratings_catalog(spark, source_dir)
    users = pc.apply_email_changes(spark, catalog_root(spark, source_dir), catalog,
                                   tables.read_email_changes(spark, source_dir))
    return q.user_by_id(catalog.with_tables(users=users), user_id)


def delete_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = ratings_catalog(spark, source_dir)
    return pc.apply_rating_change_log(spark, catalog_root(spark, source_dir), catalog,
                                      tables.read_rating_changes(spark, source_dir), ops=("delete",))


def insert_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per insert request; accepted rows are appended to a new ratings version."""
    catalog = written_catalog(spark, source_dir)
    changes = tables.read_rating_changes(spark, source_dir)
    pc.apply_rating_change_log(spark, catalog_root(spark, source_dir), catalog, changes, ops=("insert",))
    return ch.insert_rating(catalog, changes).verdicts


def apply_rating_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = written_catalog(spark, source_dir)
    return pc.apply_rating_change_log(spark, catalog_root(spark, source_dir), catalog,
                                      tables.read_rating_changes(spark, source_dir))


def export_query_results(spark: SparkSession, source_dir: str) -> DataFrame:
    out = f"{catalog_root(spark, source_dir)}/exports"
    return ex.export_query_results(spark, written_catalog(spark, source_dir), out)


# Quality checks and quarantines.

def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_primary_keys(qa.catalogue_keys(written_catalog(spark, source_dir),
                                                   tables.read_metadata(spark, source_dir)))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    catalog = written_catalog(spark, source_dir)
    rc = tables.read_rating_changes(spark, source_dir).filter("op = 'insert'")
    return qa.check_foreign_keys([
        ("movie_ratings", "movieId", tables.read_ratings(spark, source_dir).select("movieId"),
         _stage(spark, source_dir, "ids", "movies").select("id")),
        ("email_changes", "user_id", tables.read_email_changes(spark, source_dir).select("user_id"),
         catalog.users.select("id")),
        ("rating_changes", "user_id", rc.select("user_id"), catalog.users.select("id")),
        ("rating_changes", "movie_id", rc.select("movie_id"), catalog.movies.select("id")),
    ])


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_column_limits(tables.read_credits(spark, source_dir), tables.read_ratings(spark, source_dir),
                                  tables.read_metadata(spark, source_dir),
                                  tables.read_email_changes(spark, source_dir),
                                  tables.read_rating_changes(spark, source_dir))


def credit_parse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.parse_rejects(tables.read_credits(spark, source_dir))


def credit_member_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return cr.member_rejects(cr.parse_credit_text(cr.valid_lines(tables.read_credits(spark, source_dir))))


def metadata_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.metadata_rejects(tables.read_metadata(spark, source_dir), _stage(spark, source_dir, "ratings", "movies"))


# Whole-catalogue reports.

def duplicate_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.duplicate_ratings(ratings_catalog(spark, source_dir).ratings)


def title_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.title_collisions(rated_movies_catalog(spark, source_dir).movies)


def movie_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.movie_rating_summary(rated_movies_catalog(spark, source_dir))


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.user_activity(ratings_catalog(spark, source_dir).ratings)


def movie_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.movie_profile(written_catalog(spark, source_dir))


def crew_job_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.crew_job_counts(credits_catalog(spark, source_dir).crew)


def filmography_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    c = credits_catalog(spark, source_dir)
    return rp.filmography_counts(c.movie_cast, c.crew)


def actor_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.actor_directors(written_catalog(spark, source_dir))


def cast_of_all_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.cast_of_all_movies(credits_catalog(spark, source_dir).movie_cast)


def directors_of_all_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.directors_of_all_movies(written_catalog(spark, source_dir))


def placeholder_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.placeholder_titles(rated_movies_catalog(spark, source_dir))


# Estimates, graphs and learning.

def approx_catalog_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sk.approx_catalog_counts(tables.read_ratings(spark, source_dir))


def approx_distinct_raters(spark: SparkSession, source_dir: str) -> DataFrame:
    return sk.approx_distinct_raters(tables.read_ratings(spark, source_dir))


def approx_median_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return sk.approx_median_rating(ratings_catalog(spark, source_dir).ratings)


def approx_most_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return sk.approx_most_active_users(tables.read_ratings(spark, source_dir))


def people_components(spark: SparkSession, source_dir: str) -> DataFrame:
    c = credits_catalog(spark, source_dir)
    return gr.people_components(c.movie_cast, c.crew)


def actor_separation(spark: SparkSession, source_dir: str, actor_name: str = DEFAULT_PERSON) -> DataFrame:
    return gr.actor_separation(credits_catalog(spark, source_dir).movie_cast, actor_name)


def predict_ratings(spark: SparkSession, source_dir: str, cut: int = ml.CUT, pairs: DataFrame | None = None) -> DataFrame:
    """Predicted ratings of the viewer panel for movies that its members had not rated by then."""
    return ml.predict_ratings(tables.read_panel(spark, source_dir), cut, pairs)


def recommend_movies(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """The movies that each panel member would like best among those not rated yet."""
    return ml.recommend_movies(tables.read_panel(spark, source_dir), count)


def person_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.person_rating_summary(written_catalog(spark, source_dir))


def repeat_collaborators(spark: SparkSession, source_dir: str) -> DataFrame:
    c = credits_catalog(spark, source_dir)
    return gr.repeat_collaborators(c.movie_cast, c.crew)


def influential_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everyone in the credits, with their share of a random walk from person to movie to person."""
    c = credits_catalog(spark, source_dir)
    return co.influential_people(c.movie_cast, c.crew)


def collaborator_cores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everyone in the credits, with how deep they lie in the dense groups of people who share movies."""
    c = credits_catalog(spark, source_dir)
    return co.collaborator_cores(c.movie_cast, c.crew)


def similar_movies(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Each rated movie's nearest neighbours among the movies that the same users rated."""
    ids = [F.col(raw).try_cast("int").alias(name) for raw, name in (("userId", "user_id"), ("movieId", "movie_id"))]
    return si.nearest_neighbours(si.learn_movie_vectors(tables.read_ratings(spark, source_dir).select(*ids)), count)


def similar_person_names(spark: SparkSession, source_dir: str, max_edits: int = 2) -> DataFrame:
    c = credits_catalog(spark, source_dir)
    return nm.similar_person_names(c.movie_cast, c.crew, max_edits)


def search_movies(spark: SparkSession, source_dir: str, searches: tuple[str, ...] = DEFAULT_SEARCHES, count: int = 10) -> DataFrame:
    """Best matches of free-text searches. The first search of an application writes the index, the others read it."""
    def write(folder: str) -> None:
        se.write_search_index(se.movie_texts(tables.read_metadata(spark, source_dir)), folder)

    at = st.run_stage(spark, catalog_root(spark, source_dir), "search", write)
    return se.search_movies(se.SearchIndex.read(spark, at), list(searches), count)


def publish_catalog_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and their ratings after both change logs, read from the version of the catalogue that holds them."""
    written_catalog(spark, source_dir)
    return dl.user_ratings(dl.publish_changes(spark, catalog_root(spark, source_dir), tables.read_email_changes(spark, source_dir),
                                              tables.read_rating_changes(spark, source_dir)))


# Streams over the delivered files (each run processes what has landed, then stops).

def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{catalog_root(spark, source_dir)}/streams/{name}"


def _input_stream(spark: SparkSession, source_dir: str, name: str):
    schema = tables.read_input(spark, source_dir, name).schema
    return file_stream(spark, source_dir, schema, f"{name}.parquet")


def stream_load_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, source_dir, "load_ratings")
    base = Catalog.empty(spark).with_tables(movies=_credits_movies(spark, source_dir))
    stream = _input_stream(spark, source_dir, "movie_ratings").select("userId", "movieId", "rating", "timestamp")
    start_ratings_load(spark, stream, base, root).awaitTermination()
    added = BatchTables(spark, f"{root}/tables", RATINGS_TABLES)
    stored = stored_catalog(base, added)
    return table_counts(stored, ["movies", "users", "ratings"])


def stream_load_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, source_dir, "load_credits")
    base = Catalog.empty(spark)
    stream = _input_stream(spark, source_dir, "movie_credits").select("id", "cast", "crew")
    start_credits_load(spark, stream, base, root).awaitTermination()
    added = credit_batch_tables(spark, root)
    stored = stored_catalog(base, added)
    return table_counts(stored, ["movies", "movie_cast", "crew"])


def stream_top_rated_movies(spark: SparkSession, source_dir: str, min_ratings: int = 1000) -> DataFrame:
    root = _stream_root(spark, source_dir, f"top_rated_movies_{min_ratings}")
    movies = rated_movies_catalog(spark, source_dir).movies
    stream = _input_stream(spark, source_dir, "movie_ratings")
    live.start_top_rated_movies(spark, stream, movies, root, min_ratings).awaitTermination()
    return live.top_movies_answer(spark, root)


def stream_most_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, source_dir, "most_active_users")
    live.start_most_active_users(spark, _input_stream(spark, source_dir, "movie_ratings"), root).awaitTermination()
    return live.top_users_answer(spark, root)


def rating_bursts(spark: SparkSession, source_dir: str, min_ratings: int = 10, factor: float = 3) -> DataFrame:
    """Months in which a movie suddenly got far more ratings than before, watched over a stream."""
    root = _stream_root(spark, source_dir, f"rating_bursts_{min_ratings}_{factor}")
    ac.start_rating_bursts(_input_stream(spark, source_dir, "movie_ratings"), root, min_ratings, factor).awaitTermination()
    return ac.bursts_answer(spark, root)


def viewing_sessions(spark: SparkSession, source_dir: str, gap: int = 1800) -> DataFrame:
    """Each user's ratings grouped into sittings, over a stream."""
    root = _stream_root(spark, source_dir, f"viewing_sessions_{gap}")
    ac.start_viewing_sessions(_input_stream(spark, source_dir, "movie_ratings"), root, gap).awaitTermination()
    return ac.sessions_answer(spark, root)


def stream_update_user_email(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, source_dir, "update_user_email")
    users = ratings_catalog(spark, source_dir).users
    sc.start_email_changes(spark, _input_stream(spark, source_dir, "email_changes"), users, root).awaitTermination()
    return sc.current_users(spark, users, root)[1]


def stream_apply_rating_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, source_dir, "apply_rating_changes")
    catalog = written_catalog(spark, source_dir)
    sc.start_rating_changes(spark, _input_stream(spark, source_dir, "rating_changes"), catalog, root) \
        .awaitTermination()
    return sc.current_ratings(spark, catalog.ratings, root)
