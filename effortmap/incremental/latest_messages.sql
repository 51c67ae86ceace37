-- The latest feed message of each occurrence.
SELECT *
FROM occurrence_feed
QUALIFY row_number() OVER (PARTITION BY occurrence_id
                           ORDER BY last_interpreted DESC, message_id DESC) = 1
