-- uses: silver_build
-- How each publisher's written dates compare with its year, month and day, as ISO text.
WITH written AS (
    SELECT *, string_split(event_date, '/') AS ends,
           len(ends) <= 2 AND list_bool_and([
               part SIMILAR TO '\d{4}(-(0[1-9]|1[0-2])(-(0[1-9]|[12]\d|3[01])(T[^/]*)?)?)?'
               FOR part IN ends]) AS readable,
           ends[1][:10] AS opens, ends[-1][:10] || '~' AS closes,
           printf('%d-%02d', year, month) || coalesce(printf('-%02d', day), '') AS stated
    FROM silver_build
), judged AS (
    SELECT coalesce(institution_code, 'UNKNOWN') AS institution_code,
           CASE WHEN day IS NOT NULL AND try(make_date(year, month, day)) IS NULL
                    THEN 'impossible_day'
                WHEN event_date IS NULL THEN 'no_text'
                WHEN NOT readable THEN 'unreadable'
                WHEN stated <= closes AND stated || '~' >= opens THEN 'agrees'
                WHEN day <= 12 AND printf('%d-%02d-%02d', year, day, month) BETWEEN opens AND closes
                    THEN 'day_and_month_swapped'
                ELSE 'conflict' END AS verdict
    FROM written
)
SELECT institution_code, verdict, count(*) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY institution_code) AS share
FROM judged
GROUP BY institution_code, verdict
