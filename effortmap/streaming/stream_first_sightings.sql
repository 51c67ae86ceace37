-- uses: valid_messages, silver_build
-- The first message of each species in a cell where no clean row has it.
SELECT grid_cell, species, message_id, occurrence_id, received_at,
       grid_cell NOT IN (SELECT grid_cell FROM silver_build) AS new_cell
FROM valid_messages ANTI JOIN silver_build USING (grid_cell, species)
QUALIFY row_number() OVER (PARTITION BY grid_cell, species ORDER BY received_at, message_id) = 1
