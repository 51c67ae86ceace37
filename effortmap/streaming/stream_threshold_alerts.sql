-- uses: first_messages, silver_build
-- The messages that take a cell's running count past 6, 27 and 500.
WITH counted AS (
    SELECT grid_cell, message_id, received_at,
           coalesce(stored, 0)
           + row_number() OVER (PARTITION BY grid_cell ORDER BY received_at, message_id) AS reached
    FROM first_messages
    ANTI JOIN occurrences USING (occurrence_id)
    LEFT JOIN (SELECT grid_cell, count(*) AS stored FROM silver_build GROUP BY ALL)
        USING (grid_cell)
)
SELECT grid_cell, threshold, new_category, message_id, received_at
FROM counted
JOIN (VALUES (6, 'Moderately undersampled'), (27, 'Near average'), (500, 'Oversampled'))
     AS steps(threshold, new_category) ON reached = threshold + 1
