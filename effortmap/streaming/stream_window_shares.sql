-- uses: valid_messages, cell_continents
-- Punctual and late messages per sliding week and continent.
SELECT window_start, continent, count(*) FILTER (NOT is_late) AS on_time,
       count(*) FILTER (is_late) AS late,
       on_time / nullif(sum(on_time) OVER (PARTITION BY window_start), 0) AS share
FROM (SELECT continent, is_late,
             to_timestamp((epoch_us(last_interpreted) // 86400000000 - unnest(range(7))) * 86400)
                 AS window_start
      FROM valid_messages JOIN cell_continents USING (grid_cell))
GROUP BY window_start, continent
