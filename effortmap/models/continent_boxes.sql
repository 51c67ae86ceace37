-- The continent boxes, in the order in which they are tried.
FROM (VALUES (1, 'North America', 15, 75, -170, -50),
             (2, 'South America', -60, 15, -85, -30),
             (3, 'Europe', 35, 75, -15, 45),
             (4, 'Africa', -40, 40, -20, 55),
             (5, 'Asia', 0, 80, 25, 180),
             (6, 'Oceania', -55, -5, 110, 180),
             (7, 'Antarctica', -1e9, -61, -1e9, 1e9)
     ) AS boxes(priority, name, south, north, west, east)
