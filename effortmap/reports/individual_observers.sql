-- uses: silver_build
-- The observer entries of each cell, and the people whom they name.
WITH signatures AS (
    SELECT grid_cell, observer_key, nullif(trim(name, ' '), '') AS person,
           count(DISTINCT nullif(trim(name, ' '), '')) OVER (PARTITION BY observer_key) AS team_size
    FROM (SELECT *, unnest(string_split(replace(observer_key, ';', '|'), '|')) AS name
          FROM silver_build WHERE observer_key NOT IN ('anonymous', ''))
)
SELECT grid_cell, count(DISTINCT observer_key) AS observer_entries,
       count(DISTINCT person) AS people,
       people - count(DISTINCT person) FILTER (team_size = 1) AS only_in_teams
FROM signatures
GROUP BY grid_cell
