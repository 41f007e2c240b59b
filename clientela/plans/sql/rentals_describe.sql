-- rentals_describe
WITH clean AS (
  SELECT id, city, area, rooms, bathroom, parking_spaces, floor, animal, furniture,
    CASE WHEN regexp_full_match(regexp_replace(hoa, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(hoa, '[R$\s,]', '', 'g') AS DOUBLE) END AS hoa, CASE WHEN regexp_full_match(regexp_replace(rent_amount, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(rent_amount, '[R$\s,]', '', 'g') AS DOUBLE) END AS rent_amount, CASE WHEN regexp_full_match(regexp_replace(property_tax, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(property_tax, '[R$\s,]', '', 'g') AS DOUBLE) END AS property_tax,
    CASE WHEN regexp_full_match(regexp_replace(fire_insurance, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(fire_insurance, '[R$\s,]', '', 'g') AS DOUBLE) END AS fire_insurance, CASE WHEN regexp_full_match(regexp_replace(total, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(total, '[R$\s,]', '', 'g') AS DOUBLE) END AS total
  FROM rentals
)
SELECT 'id' AS column_name, count(id) AS count, avg(id) AS mean, stddev_samp(id) AS std, CAST(min(id) AS DOUBLE) AS min,
  quantile_cont(CAST(id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(id AS DOUBLE), 0.75) AS q75,
  CAST(max(id) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'area' AS column_name, count(area) AS count, avg(area) AS mean, stddev_samp(area) AS std, CAST(min(area) AS DOUBLE) AS min,
  quantile_cont(CAST(area AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(area AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(area AS DOUBLE), 0.75) AS q75,
  CAST(max(area) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'rooms' AS column_name, count(rooms) AS count, avg(rooms) AS mean, stddev_samp(rooms) AS std, CAST(min(rooms) AS DOUBLE) AS min,
  quantile_cont(CAST(rooms AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(rooms AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(rooms AS DOUBLE), 0.75) AS q75,
  CAST(max(rooms) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'bathroom' AS column_name, count(bathroom) AS count, avg(bathroom) AS mean, stddev_samp(bathroom) AS std, CAST(min(bathroom) AS DOUBLE) AS min,
  quantile_cont(CAST(bathroom AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(bathroom AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(bathroom AS DOUBLE), 0.75) AS q75,
  CAST(max(bathroom) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'parking_spaces' AS column_name, count(parking_spaces) AS count, avg(parking_spaces) AS mean, stddev_samp(parking_spaces) AS std, CAST(min(parking_spaces) AS DOUBLE) AS min,
  quantile_cont(CAST(parking_spaces AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(parking_spaces AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(parking_spaces AS DOUBLE), 0.75) AS q75,
  CAST(max(parking_spaces) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'hoa' AS column_name, count(hoa) AS count, avg(hoa) AS mean, stddev_samp(hoa) AS std, CAST(min(hoa) AS DOUBLE) AS min,
  quantile_cont(CAST(hoa AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(hoa AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(hoa AS DOUBLE), 0.75) AS q75,
  CAST(max(hoa) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'rent_amount' AS column_name, count(rent_amount) AS count, avg(rent_amount) AS mean, stddev_samp(rent_amount) AS std, CAST(min(rent_amount) AS DOUBLE) AS min,
  quantile_cont(CAST(rent_amount AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(rent_amount AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(rent_amount AS DOUBLE), 0.75) AS q75,
  CAST(max(rent_amount) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'property_tax' AS column_name, count(property_tax) AS count, avg(property_tax) AS mean, stddev_samp(property_tax) AS std, CAST(min(property_tax) AS DOUBLE) AS min,
  quantile_cont(CAST(property_tax AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(property_tax AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(property_tax AS DOUBLE), 0.75) AS q75,
  CAST(max(property_tax) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'fire_insurance' AS column_name, count(fire_insurance) AS count, avg(fire_insurance) AS mean, stddev_samp(fire_insurance) AS std, CAST(min(fire_insurance) AS DOUBLE) AS min,
  quantile_cont(CAST(fire_insurance AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(fire_insurance AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(fire_insurance AS DOUBLE), 0.75) AS q75,
  CAST(max(fire_insurance) AS DOUBLE) AS max FROM clean
UNION ALL
SELECT 'total' AS column_name, count(total) AS count, avg(total) AS mean, stddev_samp(total) AS std, CAST(min(total) AS DOUBLE) AS min,
  quantile_cont(CAST(total AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(total AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(total AS DOUBLE), 0.75) AS q75,
  CAST(max(total) AS DOUBLE) AS max FROM clean
