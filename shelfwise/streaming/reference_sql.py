"""DuckDB SQL stating the final tables of the streaming jobs once their
input is drained; they equal batch computations over the whole input."""

from shelfwise.plans.reference_sql import VALID_RATINGS_CTE

DAILY_RATINGS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS rated_date, count(*) AS n,
       count(*) FILTER (WHERE rating > 0) AS scored
FROM valid GROUP BY 1"""

USER_COUNTS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, count(*) AS n, max(rated_at) AS last_rated_at FROM valid GROUP BY user_id"""

LATEST_RATINGS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, isbn, arg_max(rating, (rated_at, loaded_at, rating)) AS rating, max(rated_at) AS rated_at
FROM valid GROUP BY user_id, isbn"""
