-- uses: valid_records
-- Each valid feed message once, with whether it came over 72 hours after its version time.
SELECT DISTINCT *, epoch_us(received_at) - epoch_us(last_interpreted) > 72 * 3600e6 AS is_late
FROM valid_records
WHERE message_id IS NOT NULL
