"""DuckDB SQL reference implementation of the only :mod:`.clusters` query expressible in SQL."""

from curbsignal.queries.hotspots_sql import with_matches_cte


def _z_score(column: str) -> str:
    return f"""if(min({column}) OVER () = max({column}) OVER (), 0,
                  ({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()) AS z_{column}"""


STANDARDIZE_MATCH_FEATURES = with_matches_cte(f"""
SELECT line_no, {_z_score("latitude")}, {_z_score("longitude")}, {_z_score("distance")},
       {_z_score("stars")}, {_z_score("review_count")}
FROM (
    SELECT line_no, latitude, longitude, distance_miles AS distance,
           coalesce(nearest_stars, median(nearest_stars) OVER ()) AS stars,
           coalesce(nearest_review_count, 0) AS review_count
    FROM matches
)
""")
