-- uses: silver_build
-- How much of each cell's data is anonymous, and how few observers made half of the rest.
WITH named AS (
    SELECT grid_cell, observer_key, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY grid_cell) AS total,
           sum(count(*)) OVER busiest AS so_far, row_number() OVER busiest AS place
    FROM silver_build
    WHERE observer_key <> 'anonymous'
    GROUP BY grid_cell, observer_key
    WINDOW busiest AS (PARTITION BY grid_cell ORDER BY count(*) DESC, observer_key)
), cells AS (
    SELECT grid_cell, count(*) AS observations,
           avg((observer_key = 'anonymous')::INT) AS anonymous_share
    FROM silver_build
    GROUP BY grid_cell
)
SELECT grid_cell, observations, anonymous_share, count(place) AS named_observers,
       arg_min(observer_key, place) AS top_observer, max(n / total) AS top_share,
       min(place) FILTER (2 * so_far >= total) AS observers_for_half
FROM cells LEFT JOIN named USING (grid_cell)
GROUP BY ALL
