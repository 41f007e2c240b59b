-- validate_rent_requests
WITH e AS (SELECT request_id, list_filter([CASE WHEN city IS NULL THEN 'city' END, CASE WHEN area IS NULL THEN 'area' END, CASE WHEN rooms IS NULL THEN 'rooms' END, CASE WHEN bathroom IS NULL THEN 'bathroom' END, CASE WHEN parking_spaces IS NULL THEN 'parking_spaces' END, CASE WHEN floor IS NULL THEN 'floor' END, CASE WHEN animal IS NULL THEN 'animal' END, CASE WHEN furniture IS NULL THEN 'furniture' END, CASE WHEN hoa IS NULL THEN 'hoa' END, CASE WHEN property_tax IS NULL THEN 'property_tax' END, CASE WHEN fire_insurance IS NULL THEN 'fire_insurance' END], lambda x: x IS NOT NULL) AS errors FROM rent_requests)
SELECT request_id, len(errors) = 0 AS valid, errors FROM e
