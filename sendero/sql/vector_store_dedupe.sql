-- Latest point per place and position; dropped counts the other points of the group.
WITH ok AS (SELECT * FROM place_vectors WHERE len(vector) = 768),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY place, lat, lon ORDER BY refreshed_at DESC, id) AS rn,
           count(*) OVER (PARTITION BY place, lat, lon) AS n
    FROM ok
)
SELECT id, place, lat, lon, pois, text, refreshed_at, vector, CAST(n - 1 AS INTEGER) AS dropped
FROM ranked WHERE rn = 1
