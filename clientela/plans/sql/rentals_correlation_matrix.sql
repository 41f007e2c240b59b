-- rentals_correlation_matrix
WITH clean AS (
  SELECT id, city, area, rooms, bathroom, parking_spaces, floor, animal, furniture,
    CASE WHEN regexp_full_match(regexp_replace(hoa, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(hoa, '[R$\s,]', '', 'g') AS DOUBLE) END AS hoa, CASE WHEN regexp_full_match(regexp_replace(rent_amount, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(rent_amount, '[R$\s,]', '', 'g') AS DOUBLE) END AS rent_amount, CASE WHEN regexp_full_match(regexp_replace(property_tax, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(property_tax, '[R$\s,]', '', 'g') AS DOUBLE) END AS property_tax,
    CASE WHEN regexp_full_match(regexp_replace(fire_insurance, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(fire_insurance, '[R$\s,]', '', 'g') AS DOUBLE) END AS fire_insurance, CASE WHEN regexp_full_match(regexp_replace(total, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(total, '[R$\s,]', '', 'g') AS DOUBLE) END AS total
  FROM rentals
)
SELECT 'id' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN id END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'id' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE id IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN id END) > 0 AND stddev_samp(CASE WHEN id IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN id END, CASE WHEN id IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN area END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'area' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE area IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN area END) > 0 AND stddev_samp(CASE WHEN area IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN area END, CASE WHEN area IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN rooms END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'rooms' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN rooms END) > 0 AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN rooms END, CASE WHEN rooms IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN bathroom END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'bathroom' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE bathroom IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN bathroom END) > 0 AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN bathroom END, CASE WHEN bathroom IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN parking_spaces END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'parking_spaces' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE parking_spaces IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN parking_spaces END) > 0 AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN parking_spaces END, CASE WHEN parking_spaces IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN hoa END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'hoa' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE hoa IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN hoa END) > 0 AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN hoa END, CASE WHEN hoa IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN rent_amount END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'rent_amount' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE rent_amount IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN rent_amount END) > 0 AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN rent_amount END, CASE WHEN rent_amount IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN property_tax END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'property_tax' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE property_tax IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN property_tax END) > 0 AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN property_tax END, CASE WHEN property_tax IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN fire_insurance END) > 0
       THEN 1.0 END AS correlation FROM clean
UNION ALL
SELECT 'fire_insurance' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE fire_insurance IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN fire_insurance END) > 0 AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN total END) > 0
       THEN corr(CASE WHEN total IS NOT NULL THEN fire_insurance END, CASE WHEN fire_insurance IS NOT NULL THEN total END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'id' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND id IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN id IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN id END) > 0
       THEN corr(CASE WHEN id IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN id END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'area' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND area IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN area IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN area END) > 0
       THEN corr(CASE WHEN area IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN area END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'rooms' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND rooms IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rooms IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN rooms END) > 0
       THEN corr(CASE WHEN rooms IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN rooms END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'bathroom' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND bathroom IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN bathroom IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN bathroom END) > 0
       THEN corr(CASE WHEN bathroom IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN bathroom END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'parking_spaces' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND parking_spaces IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN parking_spaces IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN parking_spaces END) > 0
       THEN corr(CASE WHEN parking_spaces IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN parking_spaces END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'hoa' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND hoa IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN hoa IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN hoa END) > 0
       THEN corr(CASE WHEN hoa IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN hoa END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'rent_amount' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND rent_amount IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN rent_amount IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN rent_amount END) > 0
       THEN corr(CASE WHEN rent_amount IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN rent_amount END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'property_tax' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND property_tax IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN property_tax IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN property_tax END) > 0
       THEN corr(CASE WHEN property_tax IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN property_tax END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'fire_insurance' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND fire_insurance IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN fire_insurance IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN fire_insurance END) > 0
       THEN corr(CASE WHEN fire_insurance IS NOT NULL THEN total END, CASE WHEN total IS NOT NULL THEN fire_insurance END) END AS correlation FROM clean
UNION ALL
SELECT 'total' AS x, 'total' AS y,
  CASE WHEN count(*) FILTER (WHERE total IS NOT NULL AND total IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN total IS NOT NULL THEN total END) > 0 AND stddev_samp(CASE WHEN total IS NOT NULL THEN total END) > 0
       THEN 1.0 END AS correlation FROM clean
