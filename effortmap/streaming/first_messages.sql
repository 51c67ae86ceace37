-- uses: valid_messages
-- The first valid message to arrive for each occurrence.
SELECT *
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY received_at, message_id) = 1
