-- uses: current_messages
-- The silver rows that the whole feed leaves.
SELECT occurrence_id, message_id, species, latitude, longitude, year, month, grid_cell,
       country_clean, hemisphere, observer_key
FROM current_messages
