-- uses: refreshed_rows
-- The cell ranking and the continent summary of the refreshed store.
SELECT 'cells' AS report, lat_bin || '_' || lon_bin AS area, continent,
       abs(lat_bin) || if(lat_bin >= 0, 'N / ', 'S / ') || abs(lon_bin) || if(lon_bin >= 0, 'E', 'W')
           AS grid_label,
       count(*) AS observations,
       (count(*) - avg(count(*)) OVER ()) / nullif(stddev_samp(count(*)) OVER (), 0) AS sampling_zscore,
       rank() OVER (ORDER BY count(*)) AS report_rank
FROM refreshed_rows
GROUP BY lat_bin, lon_bin, continent
UNION ALL BY NAME
SELECT 'continents' AS report, area, area AS continent, count(*) AS observations,
       count(DISTINCT species) AS unique_species, count(DISTINCT (lat_bin, lon_bin)) AS grid_cells,
       rank() OVER (ORDER BY count(*) DESC) AS report_rank
FROM (SELECT *, replace(continent, 'Antarctica', 'Other') AS area FROM refreshed_rows)
GROUP BY area
