"""Table shapes of the catalogue and of its raw inputs."""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("title", T.StringType()),
])

MOVIE_CAST = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("cast_id", T.IntegerType()),
    T.StructField("character_name", T.StringType()),
    T.StructField("credit_id", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("cast_order", T.IntegerType()),
    T.StructField("profile_path", T.StringType()),
])

CREW = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("credit_id", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("profile_path", T.StringType()),
])

USERS = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("rating", T.DecimalType(2, 1)),
    T.StructField("timestamp", T.LongType()),
])

TABLES = {
    "movies": MOVIES,
    "movie_cast": MOVIE_CAST,
    "crew": CREW,
    "users": USERS,
    "ratings": RATINGS,
}

# The declared text limit of every string column (VARCHAR(255)).
TEXT_LIMIT = 255

# Raw inputs as delivered.
RAW_CREDITS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("cast", T.StringType()),
    T.StructField("crew", T.StringType()),
])

RAW_RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# Members of the parsed credit lists: the keys the catalogue reads.
CAST_MEMBER = T.StructType([
    T.StructField("cast_id", T.IntegerType()),
    T.StructField("character", T.StringType()),
    T.StructField("credit_id", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("profile_path", T.StringType()),
])

CREW_MEMBER = T.StructType([
    T.StructField("credit_id", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("profile_path", T.StringType()),
])


def as_text(member: T.StructType) -> T.StructType:
    """The same member with every field read as text, so bad numbers stay visible."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in member.fields])
