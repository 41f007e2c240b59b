-- rent_request_city_codes
SELECT request_id,
  CAST(CASE city WHEN 'São Paulo' THEN 0 WHEN 'Rio de Janeiro' THEN 1 WHEN 'Belo Horizonte' THEN 2 WHEN 'Porto Alegre' THEN 3
                 WHEN 'Curitiba' THEN 4 WHEN 'Campinas' THEN 5 WHEN 'Brasília' THEN 6 ELSE 0 END AS INTEGER) AS city_code,
  CAST(CASE animal WHEN 'acept' THEN 1 ELSE 0 END AS INTEGER) AS animal_code,
  CAST(CASE furniture WHEN 'furnished' THEN 1 ELSE 0 END AS INTEGER) AS furniture_code
FROM rent_requests
