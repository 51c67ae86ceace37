-- uses: bias_metrics
-- Each cell's category by the fixed cut points and by the quartiles.
SELECT grid_cell, n AS total_observations,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + (n > 6)::INT + (n > 27)::INT + (n > 500)::INT] AS fixed_category,
       bias_category, fixed_category = bias_category AS agrees
FROM (SELECT grid_cell, total_observations AS n, bias_category FROM bias_metrics)
