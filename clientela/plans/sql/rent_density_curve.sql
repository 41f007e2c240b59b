-- rent_density_curve
WITH clean AS (
  SELECT id, city, area, rooms, bathroom, parking_spaces, floor, animal, furniture,
    CASE WHEN regexp_full_match(regexp_replace(hoa, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(hoa, '[R$\s,]', '', 'g') AS DOUBLE) END AS hoa, CASE WHEN regexp_full_match(regexp_replace(rent_amount, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(rent_amount, '[R$\s,]', '', 'g') AS DOUBLE) END AS rent_amount, CASE WHEN regexp_full_match(regexp_replace(property_tax, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(property_tax, '[R$\s,]', '', 'g') AS DOUBLE) END AS property_tax,
    CASE WHEN regexp_full_match(regexp_replace(fire_insurance, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(fire_insurance, '[R$\s,]', '', 'g') AS DOUBLE) END AS fire_insurance, CASE WHEN regexp_full_match(regexp_replace(total, '[R$\s,]', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(regexp_replace(total, '[R$\s,]', '', 'g') AS DOUBLE) END AS total
  FROM rentals
),
v AS (SELECT rent_amount AS v FROM clean WHERE rent_amount IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v),
grid AS (SELECT CAST(k + 1 AS INTEGER) AS point, lo + k * (hi - lo) / 199 AS x, s * pow(n, -0.2) AS h, n FROM st, range(200) r(k) WHERE n >= 2 AND hi > lo)
SELECT point, x, sum(exp(-pow((x - v) / h, 2) / 2) / sqrt(2 * pi())) / (n * h) AS density FROM grid, v GROUP BY point, x, h, n
