-- rentals_table_profile
WITH clean AS (
  SELECT id, city, area, rooms, bathroom, parking_spaces, floor, animal, furniture,
    CASE WHEN regexp_full_match(regexp_replace(hoa, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(hoa, '[R$\s,]', '', 'g') AS DOUBLE) END AS hoa, CASE WHEN regexp_full_match(regexp_replace(rent_amount, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(rent_amount, '[R$\s,]', '', 'g') AS DOUBLE) END AS rent_amount, CASE WHEN regexp_full_match(regexp_replace(property_tax, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(property_tax, '[R$\s,]', '', 'g') AS DOUBLE) END AS property_tax,
    CASE WHEN regexp_full_match(regexp_replace(fire_insurance, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(fire_insurance, '[R$\s,]', '', 'g') AS DOUBLE) END AS fire_insurance, CASE WHEN regexp_full_match(regexp_replace(total, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(total, '[R$\s,]', '', 'g') AS DOUBLE) END AS total
  FROM rentals
)
SELECT 1 AS position, 'id' AS column_name, 'bigint' AS type, count(id) AS non_null, count(*) - count(id) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 2 AS position, 'city' AS column_name, 'string' AS type, count(city) AS non_null, count(*) - count(city) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 3 AS position, 'area' AS column_name, 'bigint' AS type, count(area) AS non_null, count(*) - count(area) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 4 AS position, 'rooms' AS column_name, 'int' AS type, count(rooms) AS non_null, count(*) - count(rooms) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 5 AS position, 'bathroom' AS column_name, 'int' AS type, count(bathroom) AS non_null, count(*) - count(bathroom) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 6 AS position, 'parking_spaces' AS column_name, 'int' AS type, count(parking_spaces) AS non_null, count(*) - count(parking_spaces) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 7 AS position, 'floor' AS column_name, 'string' AS type, count(floor) AS non_null, count(*) - count(floor) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 8 AS position, 'animal' AS column_name, 'string' AS type, count(animal) AS non_null, count(*) - count(animal) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 9 AS position, 'furniture' AS column_name, 'string' AS type, count(furniture) AS non_null, count(*) - count(furniture) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 10 AS position, 'hoa' AS column_name, 'double' AS type, count(hoa) AS non_null, count(*) - count(hoa) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 11 AS position, 'rent_amount' AS column_name, 'double' AS type, count(rent_amount) AS non_null, count(*) - count(rent_amount) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 12 AS position, 'property_tax' AS column_name, 'double' AS type, count(property_tax) AS non_null, count(*) - count(property_tax) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 13 AS position, 'fire_insurance' AS column_name, 'double' AS type, count(fire_insurance) AS non_null, count(*) - count(fire_insurance) AS nulls, count(*) AS rows FROM clean
UNION ALL
SELECT 14 AS position, 'total' AS column_name, 'double' AS type, count(total) AS non_null, count(*) - count(total) AS nulls, count(*) AS rows FROM clean
