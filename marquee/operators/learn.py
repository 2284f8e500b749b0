"""Learning from stored ratings: predictions for given pairs, and movies to recommend.

The model is the mean rating, damped offsets per movie and per user, and factors that Spark ML's alternating least
squares fits to what these leave unexplained. Users and movies without ratings get the offsets and factors of nobody:
zero. Ids must fit 32 bits, as the factor model asks for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

# Shrinkage of the movie and user offsets toward zero (in pseudo-ratings).
MOVIE_DAMPING = 2.0
USER_DAMPING = 2.0
RANK = 8
REGULARISATION = 0.05
# Default start of the ratings to predict: 2016-01-01.
CUT = 1451606400
_USERS, _MOVIES = 1024, 4096
# Lengths of user factors for which the reach of movies is noted, and what rounding may change in a score.
_LENGTHS, _SLACK = 64, 1e-9


@dataclass(frozen=True)
class RatingModel:
    """The mean rating, and one vector per user and per movie; a prediction is the mean plus their inner product."""

    mean: float
    users: DataFrame
    movies: DataFrame


def _offsets(rows: DataFrame, key: str, left_over: Column, damping: float) -> DataFrame:
    return rows.groupBy(key).agg((F.sum(left_over) / (F.count("*") + damping)).alias(f"{key}_offset"))


def fit(ratings: DataFrame, max_iter: int = 10, reg: float = REGULARISATION, seed: int = 7) -> RatingModel:
    """Learn from the non-null ratings; a pair rated several times counts once, with its mean rating."""
    spark = ratings.sparkSession
    work_dir(spark)
    known = ratings.where("rating is not null").groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating")).checkpoint()
    mean = known.agg(F.avg("rating")).first()[0]
    if mean is None:
        nobody = "{} long, {}_vector array<double>"
        return RatingModel(2.75, *(spark.createDataFrame([], nobody.format(k, k[:-3])) for k in ("user_id", "movie_id")))
    movies = _offsets(known, "movie_id", F.col("rating") - mean, MOVIE_DAMPING)
    rest = known.join(movies, "movie_id")
    users = _offsets(rest, "user_id", F.col("rating") - mean - F.col("movie_id_offset"), USER_DAMPING)
    rest = rest.join(users, "user_id").withColumn("rest", F.col("rating") - mean - F.col("movie_id_offset") - F.col("user_id_offset"))
    rest = rest.select("user_id", "movie_id", F.col("rest").cast("float")).checkpoint()
    blocks = max(10, spark.sparkContext.defaultParallelism)
    model = ALS(rank=RANK, maxIter=max_iter, regParam=reg, numUserBlocks=blocks, numItemBlocks=blocks, userCol="user_id", itemCol="movie_id", ratingCol="rest", seed=seed).fit(rest)

    def vectors(offsets: DataFrame, key: str, factors: DataFrame, first: list[Column]) -> DataFrame:
        found = offsets.join(factors.select(F.col("id").cast("long").alias(key), "features"), key, "left")
        features = F.coalesce(F.transform("features", lambda x: x.cast("double")), F.array_repeat(F.lit(0.0), RANK))
        return found.select(key, F.concat(F.array(*first), features).alias(f"{key[:-3]}_vector"))

    return RatingModel(
        mean,
        vectors(users, "user_id", model.userFactors, [F.lit(1.0), F.col("user_id_offset")]).checkpoint(),
        vectors(movies, "movie_id", model.itemFactors, [F.col("movie_id_offset"), F.lit(1.0)]).checkpoint(),
    )


def _with_unknown(frame: DataFrame, model: RatingModel, key: str) -> DataFrame:
    """Add each user's or movie's vector; an unknown one has no tendency, and no taste."""
    vectors, column = (model.users, "user_vector") if key == "user_id" else (model.movies, "movie_vector")
    neutral = [1.0, 0.0] if key == "user_id" else [0.0, 1.0]
    unknown = F.array(*map(F.lit, neutral + [0.0] * RANK))
    return frame.join(vectors, key, "left").withColumn(column, F.coalesce(column, unknown))


def predict_ratings(ratings: DataFrame, cut: int = CUT, pairs: DataFrame | None = None) -> DataFrame:
    """Predicted rating of each (user, movie) pair, from 0.5 to 5: user_id, movie_id, prediction.

    Only ratings before cut are learned from. By default the pairs are those first rated at or after cut.
    """
    known = ratings.where(F.col("timestamp") < cut)
    keys = ["user_id", "movie_id"]
    if pairs is None:
        pairs = ratings.where(F.col("timestamp") >= cut).join(known, keys, "left_anti")
    model = fit(known)
    found = _with_unknown(_with_unknown(pairs.select(keys).distinct(), model, "user_id"), model, "movie_id")
    products = F.zip_with("user_vector", "movie_vector", lambda u, m: u * m)
    prediction = F.lit(model.mean) + F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return found.select(*keys, F.greatest(F.lit(0.5), F.least(F.lit(5.0), prediction)).alias("prediction"))


def _length(vector: str) -> Column:
    """Length of the factors in a vector, without its offsets."""
    return F.sqrt(F.aggregate(F.slice(vector, 3, RANK), F.lit(0.0), lambda total, x: total + x * x))


def _without_rated(scores: np.ndarray, movie_ids: np.ndarray, rated: np.ndarray, n_rated: np.ndarray) -> np.ndarray:
    """Set the scores of each user's rated movies to minus infinity; movie_ids must ascend."""
    at = np.minimum(np.searchsorted(movie_ids, rated), len(movie_ids) - 1)
    here = movie_ids[at] == rated
    scores[np.repeat(np.arange(len(scores)), n_rated)[here], at[here]] = -np.inf
    return scores


def recommend_movies(ratings: DataFrame, count: int = 10) -> DataFrame:
    """The movies each user would like best among those without a row of theirs: user_id, rank, movie_id, prediction.

    A few movies that most users like give each user a least score: that of the last of their best among these. Then
    blocks of users meet blocks of movies, but only where the offsets and the lengths of the factors allow such a score.
    Both are sorted by what decides that, so most pairs of blocks never meet. No movie that belongs in the answer is lost,
    and a task's memory does not grow with the number of users or movies.
    """
    model = fit(ratings)
    users = _with_unknown(ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated")), model, "user_id")
    movies = _with_unknown(ratings.select("movie_id").distinct(), model, "movie_id")
    usual, longest = model.users.agg(F.avg(_length("user_vector")), F.max(_length("user_vector"))).first()
    promise = F.desc(F.element_at("movie_vector", 1) + F.lit(usual or 0.0) * _length("movie_vector"))
    liked = sorted(movies.orderBy(promise, "movie_id").limit(_MOVIES).collect(), key=lambda r: r.movie_id)
    liked_ids, liked_vectors = np.array([r.movie_id for r in liked], np.int64), np.array([r.movie_vector for r in liked])
    # What a block of movies can reach is noted for these lengths of a user's factors.
    lengths = np.linspace(0, (longest or 0.0) * (1 + _SLACK) + _SLACK, _LENGTHS + 1)[1:]

    def ask(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _USERS):
                part = frame.iloc[start : start + _USERS]
                vectors, n_rated = np.stack(part["user_vector"]), part["rated"].map(len).to_numpy(np.int64)
                rated = np.concatenate(part["rated"].to_list()).astype(np.int64)
                least = np.full(len(part), -np.inf)
                if len(liked_ids) >= count:
                    least = np.partition(_without_rated(vectors @ liked_vectors.T, liked_ids, rated, n_rated), -count, axis=1)[:, -count] - _SLACK
                step = int(np.searchsorted(lengths, np.linalg.norm(vectors[:, 2:], axis=1).max()))
                row = [part["user_id"].to_numpy(np.int64), vectors, n_rated, rated, least]
                yield pd.DataFrame([[*(x.tobytes() for x in row), step, (least - vectors[:, 1]).min()]], columns=["ids", "vectors", "n_rated", "rated", "least", "step", "needed"])

    def offer(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _MOVIES):
                part = frame.iloc[start : start + _MOVIES].sort_values("movie_id")
                vectors = np.stack(part["movie_vector"])
                reach = (vectors[:, :1] + np.linalg.norm(vectors[:, 2:], axis=1)[:, None] * lengths).max(axis=0)
                yield pd.DataFrame({"movie_ids": [part["movie_id"].to_numpy(np.int64).tobytes()], "movie_vectors": [vectors.tobytes()], "reach": [reach]})

    asked = users.orderBy(_length("user_vector")).mapInPandas(ask, "ids binary, vectors binary, n_rated binary, rated binary, least binary, step int, needed double")
    offered = movies.orderBy(promise).mapInPandas(offer, "movie_ids binary, movie_vectors binary, reach array<double>")
    mean = model.mean

    def best(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                user_ids, movie_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.movie_ids, np.int64)
                scores = np.frombuffer(row.vectors).reshape(len(user_ids), -1) @ np.frombuffer(row.movie_vectors).reshape(len(movie_ids), -1).T
                _without_rated(scores, movie_ids, np.frombuffer(row.rated, np.int64), np.frombuffer(row.n_rated, np.int64))
                user, movie = np.nonzero((scores >= np.frombuffer(row.least)[:, None]) & (scores > -np.inf))
                found = scores[user, movie]
                # Equal predictions keep the order of the ids.
                order = np.lexsort((movie, -found, user))
                user, movie, found = user[order], movie[order], found[order]
                top = np.arange(len(user)) - np.searchsorted(user, user) < count
                yield pd.DataFrame({"user_id": user_ids[user[top]], "movie_id": movie_ids[movie[top]], "prediction": mean + found[top]})

    pairs = asked.join(offered, F.expr("reach[step] >= needed")).select("ids", "vectors", "n_rated", "rated", "least", "movie_ids", "movie_vectors")
    found = pairs.mapInPandas(best, "user_id long, movie_id long, prediction double")
    order = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "movie_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("user_id", "rank", "movie_id", "prediction")
