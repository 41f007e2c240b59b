-- label_encode_rentals
WITH clean AS (
  SELECT id, city, area, rooms, bathroom, parking_spaces, floor, animal, furniture,
    CASE WHEN regexp_full_match(regexp_replace(hoa, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(hoa, '[R$\s,]', '', 'g') AS DOUBLE) END AS hoa, CASE WHEN regexp_full_match(regexp_replace(rent_amount, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(rent_amount, '[R$\s,]', '', 'g') AS DOUBLE) END AS rent_amount, CASE WHEN regexp_full_match(regexp_replace(property_tax, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(property_tax, '[R$\s,]', '', 'g') AS DOUBLE) END AS property_tax,
    CASE WHEN regexp_full_match(regexp_replace(fire_insurance, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(fire_insurance, '[R$\s,]', '', 'g') AS DOUBLE) END AS fire_insurance, CASE WHEN regexp_full_match(regexp_replace(total, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(total, '[R$\s,]', '', 'g') AS DOUBLE) END AS total
  FROM rentals
),
c_city AS (SELECT city AS v, CAST(row_number() OVER (ORDER BY city COLLATE "binary") - 1 AS INTEGER) AS code FROM (SELECT DISTINCT city FROM clean WHERE city IS NOT NULL)),
c_floor AS (SELECT floor AS v, CAST(row_number() OVER (ORDER BY floor COLLATE "binary") - 1 AS INTEGER) AS code FROM (SELECT DISTINCT floor FROM clean WHERE floor IS NOT NULL)),
c_animal AS (SELECT animal AS v, CAST(row_number() OVER (ORDER BY animal COLLATE "binary") - 1 AS INTEGER) AS code FROM (SELECT DISTINCT animal FROM clean WHERE animal IS NOT NULL)),
c_furniture AS (SELECT furniture AS v, CAST(row_number() OVER (ORDER BY furniture COLLATE "binary") - 1 AS INTEGER) AS code FROM (SELECT DISTINCT furniture FROM clean WHERE furniture IS NOT NULL))
SELECT r.id, c1.code AS city_code, c2.code AS floor_code, c3.code AS animal_code, c4.code AS furniture_code
FROM clean r LEFT JOIN c_city c1 ON c1.v = r.city LEFT JOIN c_floor c2 ON c2.v = r.floor
LEFT JOIN c_animal c3 ON c3.v = r.animal LEFT JOIN c_furniture c4 ON c4.v = r.furniture
