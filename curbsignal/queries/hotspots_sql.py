"""DuckDB SQL reference implementations of the queries in :mod:`.hotspots`."""

from curbsignal.queries.matching_sql import MATCH_REQUESTS
from curbsignal.queries.requests_sql import REQUEST_SEVERITY
from curbsignal.queries.shared_sql import line


def with_matches_cte(query: str) -> str:
    """Wrap ``query`` in a statement that defines the ``matches`` CTE it reads from."""
    return f"WITH matches AS MATERIALIZED ({MATCH_REQUESTS}) SELECT * FROM ({query})"


def _bin(axis: str, alias: str) -> str:
    low, high = f"{axis}_low", f"{axis}_high"
    margin = f"if({low} < {high}, 0, if({low} = 0, 0.001, 0.001 * abs({low})))"
    return f"""
        if({low} = {high}, 9,
           len([i FOR i IN range(1, 20) IF {low} + i * ({high} - {low}) / 20 < {axis}]))::INT
            AS {alias}_bin,
        {low} - {margin} + ({alias}_bin + 0.5) * ({high} - {low} + 2 * {margin}) / 20 AS center_{alias}
    """


_MATCHES_WITH_EXTENT = """
SELECT *, min(latitude) OVER () AS latitude_low, max(latitude) OVER () AS latitude_high,
       min(longitude) OVER () AS longitude_low, max(longitude) OVER () AS longitude_high
FROM matches
"""

_BINNED_MATCHES = f"SELECT *, {_bin('latitude', 'lat')}, {_bin('longitude', 'lon')} FROM ({_MATCHES_WITH_EXTENT})"

_GRID_COUNTS = f"""
SELECT lat_bin, lon_bin, center_lat, center_lon, count(*) AS request_count
FROM ({_BINNED_MATCHES}) GROUP BY ALL
"""

_HEXBIN_COUNTS = f"""
WITH margins AS (
    SELECT *,
           if(latitude_low < latitude_high, 0, if(latitude = 0, 0.1, 0.1 * abs(latitude))) AS up,
           if(longitude_low < longitude_high, 0, if(longitude = 0, 0.1, 0.1 * abs(longitude))) AS out,
           1e-9 * (longitude_high - longitude_low + 2 * out) AS pad
    FROM ({_MATCHES_WITH_EXTENT})
), scaled AS (
    SELECT longitude_low - out - pad AS west, longitude_high + out + pad - west AS width,
           latitude_low - up AS south, latitude_high + up - south AS height,
           (longitude - west) / width * 60 AS u, (latitude - south) / height * 34 AS v
    FROM margins
), chosen AS (
    SELECT *, pow(u - round_even(u, 0), 2) + 3 * pow(v - round_even(v, 0), 2)
              < pow(u - (floor(u) + 0.5), 2) + 3 * pow(v - (floor(v) + 0.5), 2) AS on_whole
    FROM scaled
)
SELECT if(on_whole, 2 * round_even(u, 0), 2 * floor(u) + 1)::INT AS hex_x,
       if(on_whole, 2 * round_even(v, 0), 2 * floor(v) + 1)::INT AS hex_y,
       west + hex_x / 120 * width AS center_lon, south + hex_y / 68 * height AS center_lat,
       count(*) AS request_count
FROM chosen GROUP BY ALL
"""

_COMPLAINTS_PER_BUSINESS = """
SELECT nearest_business_id AS business_id, count(*) AS complaint_count,
       coalesce(nearest_stars, (SELECT median(nearest_stars) FROM matches)) AS stars,
       coalesce(nearest_review_count, 0) AS review_count
FROM matches GROUP BY nearest_business_id, nearest_stars, nearest_review_count
"""

_POPULARITY_TREND = f"""
WITH points AS (
    SELECT business_id, ln(1 + review_count) AS x, ln(1 + complaint_count) AS y
    FROM ({_COMPLAINTS_PER_BUSINESS}) WHERE review_count >= 0
), fits AS (
    SELECT *, intercept + slope * x AS fitted, count(*) OVER () AS n, x - avg(x) OVER () AS dx
    FROM points, (SELECT {line("x", "y")} FROM points)
), margins AS (
    SELECT *, if(n > 2, 1.96 * sqrt(sum(pow(y - fitted, 2)) OVER () / (n - 2)
                                    * (1 / n + dx * dx / sum(dx * dx) OVER ())), NULL) AS margin
    FROM fits
)
SELECT business_id, x AS log_reviews, y AS log_complaints, slope, intercept, fitted,
       fitted - margin AS band_low, fitted + margin AS band_high
FROM margins
"""

_CELL_DENSITY = """
SELECT round_even(latitude * 1000, 0)::INT AS lat_cell,
       round_even(longitude * 1000, 0)::INT AS lon_cell,
       count(service_request_id) AS complaint_count,
       count(DISTINCT nearest_business_id) AS business_count
FROM matches GROUP BY ALL
"""

_DENSITY_TREND = f"""
WITH density AS ({_CELL_DENSITY})
SELECT business_count, count(*) AS cells, slope, intercept,
       intercept + slope * ln(1 + business_count) AS fitted, round(correlation, 3) AS correlation
FROM density, (SELECT {line("ln(1 + business_count)", "ln(1 + complaint_count)")} FROM density)
GROUP BY ALL
"""

_CATEGORY_DISTANCES = """
SELECT nearest_primary_category AS category, count(*) AS request_count,
       avg(distance_miles) AS mean_miles
FROM matches GROUP BY ALL
"""

_TOP_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY request_count DESC, category))::INT AS rank, category,
       request_count
FROM ({_CATEGORY_DISTANCES}) QUALIFY rank <= 10
"""

_CLOSEST_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY round(mean_miles, 9), category))::INT AS rank, *
FROM ({_CATEGORY_DISTANCES}) QUALIFY rank <= 10
"""

HOTSPOT_GRID_COUNTS = with_matches_cte(_GRID_COUNTS)
HEXBIN_COUNTS = with_matches_cte(_HEXBIN_COUNTS)
COMPLAINTS_PER_BUSINESS = with_matches_cte(_COMPLAINTS_PER_BUSINESS)
POPULARITY_TREND = with_matches_cte(_POPULARITY_TREND)
CELL_DENSITY = with_matches_cte(_CELL_DENSITY)
DENSITY_TREND = with_matches_cte(_DENSITY_TREND)
MEAN_DISTANCE_BY_CATEGORY = with_matches_cte(_CATEGORY_DISTANCES)
TOP_CATEGORIES = with_matches_cte(_TOP_CATEGORIES)
CLOSEST_CATEGORIES = with_matches_cte(_CLOSEST_CATEGORIES)

TOP_HOTSPOTS = with_matches_cte(f"""
SELECT (row_number() OVER (ORDER BY request_count DESC, lat_bin, lon_bin))::INT AS rank,
       lat_bin, lon_bin, printf('%.3f, %.3f', center_lat, center_lon) AS area, request_count
FROM ({_GRID_COUNTS}) QUALIFY rank <= 10
""")

HOTSPOT_TOP_SERVICES = with_matches_cte(f"""
SELECT lat_bin, lon_bin,
       (row_number() OVER (cell ORDER BY service_name IS NULL, count(*) DESC, service_name))::INT
           AS rank,
       service_name, count(*) AS request_count, count(*) / sum(count(*)) OVER cell AS cell_share
FROM ({_BINNED_MATCHES}) GROUP BY lat_bin, lon_bin, service_name
WINDOW cell AS (PARTITION BY lat_bin, lon_bin)
QUALIFY rank <= 5 AND service_name IS NOT NULL
""")

EXACT_HOTSPOT_BUSINESSES = with_matches_cte(f"""
SELECT lat_bin, lon_bin, count(*) AS request_count,
       count(DISTINCT nearest_business_id) AS businesses, count(DISTINCT address) AS addresses
FROM ({_BINNED_MATCHES}) JOIN service_requests USING (line_no) GROUP BY ALL
""")

CATEGORY_SEVERITY_CROSSTAB = with_matches_cte(f"""
SELECT nearest_primary_category AS category,
       count(*) FILTER (severity = 'high') AS high_count,
       count(*) FILTER (severity = 'medium') AS medium_count,
       count(*) FILTER (severity = 'low') AS low_count,
       count(*) FILTER (severity = 'unknown') AS unknown_count, count(*) AS request_count
FROM matches JOIN ({REQUEST_SEVERITY}) USING (line_no) GROUP BY ALL
""")

HOTSPOT_REPORT = with_matches_cte(f"""
SELECT (SELECT count(*) FROM matches) AS matched,
       (SELECT count(*) FROM ({_GRID_COUNTS})) AS occupied_cells,
       (SELECT count(*) FROM ({_HEXBIN_COUNTS})) AS hexagons,
       (SELECT count(*) FROM ({_COMPLAINTS_PER_BUSINESS})) AS businesses,
       (SELECT count(*) FROM ({_CELL_DENSITY})) AS density_cells,
       (SELECT max(request_count) FROM ({_GRID_COUNTS})) AS top_cell_count,
       (SELECT max(slope) FROM ({_POPULARITY_TREND})) AS popularity_slope,
       (SELECT max(slope) FROM ({_DENSITY_TREND})) AS density_slope,
       (SELECT max(correlation) FROM ({_DENSITY_TREND})) AS density_correlation,
       (SELECT category FROM ({_TOP_CATEGORIES}) WHERE rank = 1) AS top_category,
       (SELECT category FROM ({_CLOSEST_CATEGORIES}) WHERE rank = 1) AS closest_category
""")
