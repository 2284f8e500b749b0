"""Files and values at the edges of what the loads accept."""

import os
import tempfile

from pyspark.sql import functions as F

from marquee.functions.values import movie_id_from_text
from marquee.operators.graph import actor_separation
from marquee.operators.sketches import approx_most_active_users
from marquee.sources.csv import scan_credits_csv


def test_an_id_followed_by_a_line_break_is_no_id(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12.7",), (" 12",), (None,)], "id string")
    assert [r[0] for r in rows.select(movie_id_from_text(F.col("id"))).collect()] == [12, None, 12, None, None]


def test_credits_with_an_extra_column_and_a_very_long_cell(spark):
    folder = tempfile.mkdtemp(prefix="marquee-csv-")
    with open(f"{folder}/c.csv", "w") as f:
        f.write(f'id,cast,crew,note\n"1","[]","[]","x"\n"2","[]"\n"3","{"a" * 400_000}","[]","","extra"\n')
    scan = scan_credits_csv(spark, folder)
    assert sorted(map(tuple, scan.rows.collect())) == [("1", "[]", "[]"), ("2", "[]", None)]
    assert scan.skipped_count() == 1


def test_more_equally_active_users_than_the_sketch_tracks(spark):
    raw = spark.range(200_000).select((F.col("id") % 100_000).alias("userId"))
    found = approx_most_active_users(raw).collect()
    assert len({r["user_id"] for r in found}) == 10


def test_a_long_chain_of_shared_films(spark):
    rows = [(f"n{k + side}", k) for k in range(12) for side in (0, 1)]
    cast = spark.createDataFrame(rows, "name string, movie_id int")
    assert {r["name"]: r["degree"] for r in actor_separation(cast, "n0").collect()} == {f"n{k}": k for k in range(13)}
