-- uses: valid_records, latest_messages
-- The latest feed message of each occurrence, where that message is valid.
SELECT DISTINCT * FROM valid_records SEMI JOIN latest_messages USING (message_id)
