-- Every request, with whether its answer is a good page, and the records of those that are.
SELECT * EXCLUDE (body, page),
       coalesce(json_type(page) = 'OBJECT', false) AS good,
       if(json_type(page, '$.results') = 'ARRAY', json_extract(page, '$.results[*]'), []) AS records
FROM (SELECT *, if(http_status = 200 AND json_valid(body), body, NULL) AS page FROM harvest_pages)
