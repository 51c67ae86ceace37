-- uses: valid_records, cell_continents
-- The months from each sighting to the load of its first valid row, per region.
WITH firsts AS (
    SELECT continent, date_diff('month', make_date(year, month, 1),
                                make_timestamp(epoch_us(ingested_at))::DATE) AS months
    FROM valid_records JOIN cell_continents USING (grid_cell)
    WHERE message_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY ingested_at) = 1
)
SELECT region, count(*) AS observations, count(*) FILTER (months < 0) AS postdated,
       avg((months <= 12)::INT) AS share_within_year,
       quantile_cont(months, 0.5) AS median_months, quantile_cont(months, 0.9) AS p90_months
FROM (SELECT months, unnest([continent, 'World']) AS region FROM firsts)
GROUP BY region
