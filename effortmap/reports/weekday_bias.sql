-- uses: silver_build, cell_continents
-- Observations per continent and weekday of the written date.
WITH days AS (
    SELECT continent,
           CASE WHEN event_date SIMILAR TO '\d{4}-\d\d-\d\d(T[^/]*)?' AND event_date >= '0001'
                THEN isodow(try_cast(event_date[:10] AS DATE)) END AS day_number
    FROM silver_build JOIN cell_continents USING (grid_cell)
)
SELECT continent, CAST(coalesce(day_number, 0) AS INTEGER) AS weekday, count(*) AS observations,
       CASE WHEN weekday > 0
            THEN 7 * count(*) / sum(count(day_number)) OVER (PARTITION BY continent)
       END AS effort_ratio
FROM days
GROUP BY continent, day_number
