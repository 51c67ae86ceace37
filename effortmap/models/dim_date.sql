-- uses: silver_build
-- Each observed month with its name, season and decade.
SELECT DISTINCT md5(year || '-' || month) AS date_key, year, month,
       monthname(make_date(year, month, 1)) AS month_name,
       ['Winter', 'Spring', 'Summer', 'Fall'][quarter(make_date(year, month, 1) + INTERVAL 1 MONTH)]
           AS season,
       CAST(year // 10 * 10 AS BIGINT) AS decade
FROM silver_build
