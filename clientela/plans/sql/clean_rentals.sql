-- clean_rentals
WITH clean AS (
  SELECT id, city, area, rooms, bathroom, parking_spaces, floor, animal, furniture,
    CASE WHEN regexp_full_match(regexp_replace(hoa, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(hoa, '[R$\s,]', '', 'g') AS DOUBLE) END AS hoa, CASE WHEN regexp_full_match(regexp_replace(rent_amount, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(rent_amount, '[R$\s,]', '', 'g') AS DOUBLE) END AS rent_amount, CASE WHEN regexp_full_match(regexp_replace(property_tax, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(property_tax, '[R$\s,]', '', 'g') AS DOUBLE) END AS property_tax,
    CASE WHEN regexp_full_match(regexp_replace(fire_insurance, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(fire_insurance, '[R$\s,]', '', 'g') AS DOUBLE) END AS fire_insurance, CASE WHEN regexp_full_match(regexp_replace(total, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(total, '[R$\s,]', '', 'g') AS DOUBLE) END AS total
  FROM rentals
)
SELECT * FROM clean
