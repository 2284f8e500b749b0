"""Shared SQL building blocks of the restated queries (DuckDB dialect).

Each restated query says, in plain SQL over the delivered tables, what
the matching DataFrame job returns; tests run both and compare.  These common
table expressions rebuild the catalogue tables that need no literal parsing:
the movie ids, their titles, the users' ids and the stored ratings.
"""

MISSING_WORDS_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                     "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

VALID_CREDIT_LINES_CTE = r"""
credit_lines AS (
  SELECT id AS raw_id,
         CASE WHEN regexp_full_match(id, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(id, '^(-?[0-9]+)', 1) AS INTEGER) END AS movie_id,
         "cast", crew
  FROM movie_credits
),
valid_credit_lines AS (SELECT * FROM credit_lines WHERE movie_id IS NOT NULL)"""

CREDIT_MOVIES_CTE = VALID_CREDIT_LINES_CTE + """,
credit_movies AS (
  SELECT DISTINCT movie_id AS id, 'Title for movie ' || CAST(movie_id AS VARCHAR) AS title
  FROM valid_credit_lines
)"""

RATINGS_CTE = """
ratings AS (
  SELECT CAST(userId AS INTEGER) AS user_id, CAST(movieId AS INTEGER) AS movie_id,
         TRY_CAST(rating AS DECIMAL(2,1)) AS rating, CAST("timestamp" AS BIGINT) AS "timestamp"
  FROM movie_ratings
)"""

LOADED_MOVIES_CTE = CREDIT_MOVIES_CTE + """,
loaded_movies AS (
  SELECT id, title FROM credit_movies
  UNION ALL
  SELECT DISTINCT CAST(movieId AS INTEGER), 'Title for movie ' || CAST(CAST(movieId AS INTEGER) AS VARCHAR)
  FROM movie_ratings WHERE CAST(movieId AS INTEGER) NOT IN (SELECT id FROM credit_movies)
)"""

CLEAN_METADATA_CTE = rf"""
clean_metadata AS (
  SELECT line_no, TRY_CAST(regexp_extract(id, '^(-?[0-9]+)', 1) AS INTEGER) AS id, title
  FROM movie_metadata
  WHERE regexp_full_match(id, '-?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(regexp_extract(id, '^(-?[0-9]+)', 1) AS INTEGER) IS NOT NULL
    AND title IS NOT NULL AND title NOT IN ({MISSING_WORDS_SQL})
),
winners AS (
  SELECT id, arg_min(title, line_no) AS title, min(line_no) AS line_no FROM clean_metadata GROUP BY id
)"""

MOVIES_CTE = LOADED_MOVIES_CTE + "," + CLEAN_METADATA_CTE + """,
refresh_ok AS (SELECT NOT EXISTS (SELECT 1 FROM winners WHERE length(title) > 255) AS ok),
movies AS (
  SELECT m.id, CASE WHEN (SELECT ok FROM refresh_ok) AND w.id IS NOT NULL THEN w.title ELSE m.title END AS title
  FROM loaded_movies m LEFT JOIN winners w ON m.id = w.id
)"""

CATALOG_CTE = "WITH " + MOVIES_CTE + "," + RATINGS_CTE
