-- Every position against every locality within a degree of latitude. NaN is tested as text,
-- because DuckDB skips a range test that Parquet's statistics, which ignore NaN, seem to settle.
WITH points AS (
    SELECT beneficiary_id, locality_id, address.lat AS lat, address.lon AS lon
    FROM people WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND CAST(lat + lon AS VARCHAR) <> 'nan'
),
nearest AS (
    SELECT beneficiary_id, l.locality_id AS suggested_id,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(l.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(l.lat)) * pow(sin(radians(l.lon - p.lon) / 2), 2)
           ))) AS distance_km
    FROM points p
    JOIN (SELECT * FROM localities
          WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND CAST(lat + lon AS VARCHAR) <> 'nan') l
      ON l.lat BETWEEN p.lat - 1 AND p.lat + 1
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY beneficiary_id ORDER BY distance_km, suggested_id) = 1
)
SELECT beneficiary_id, locality_id, suggested_id, distance_km,
       coalesce(locality_id = suggested_id, false) AS agrees
FROM points LEFT JOIN nearest USING (beneficiary_id)
