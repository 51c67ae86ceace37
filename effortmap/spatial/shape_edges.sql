-- The edges of every usable land outline.
SELECT shape_id, continent, ring[i].lon AS x0, ring[i].lat AS y0,
       ring[i % len(ring) + 1].lon AS x1, ring[i % len(ring) + 1].lat AS y1,
       least(y0, y1) AS south, greatest(y0, y1) AS north
FROM (SELECT *, generate_subscripts(ring, 1) AS i
      FROM land_shapes
      WHERE len(ring) >= 3
        AND len(ring) = len([p FOR p IN ring IF isfinite(p.lon) AND isfinite(p.lat)]))
