-- uses: valid_records
-- The bias report rebuilt from scratch for every load week.
WITH weeks AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start) AS report
    FROM (SELECT DISTINCT loaded - dayofweek(loaded)::INT AS week_start
          FROM (SELECT make_timestamp(epoch_us(ingested_at))::DATE AS loaded FROM occurrences))
), clean AS (
    SELECT week_start, report, grid_cell
    FROM weeks JOIN valid_records ON epoch_us(ingested_at) < epoch_us(week_start + 7)
    QUALIFY row_number() OVER (PARTITION BY report, occurrence_id
                               ORDER BY (year, month, ingested_at) DESC) = 1
), reports AS (
    SELECT week_start, report, grid_cell, count(*) AS total_observations,
       rank() OVER (peers ORDER BY count(*)) AS undersampled_rank,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + (count(*) > quantile_cont(count(*), 0.25) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.5) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.75) OVER peers)::INT] AS bias_category
    FROM clean
    GROUP BY week_start, report, grid_cell
    WINDOW peers AS (PARTITION BY report)
)
SELECT this.* EXCLUDE (report), earlier.bias_category AS previous_category
FROM reports AS this
LEFT JOIN reports AS earlier
       ON earlier.grid_cell = this.grid_cell AND earlier.report = this.report - 1
