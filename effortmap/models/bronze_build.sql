-- Every raw row, with null in place of NaN coordinates.
SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude)
FROM occurrences
