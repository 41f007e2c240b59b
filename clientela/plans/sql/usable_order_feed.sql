-- usable_order_feed
SELECT r.* FROM raw_orders r LEFT JOIN (SELECT DISTINCT store_id FROM stores) s ON s.store_id = r.containerId
WHERE r.customer IS NOT NULL
  AND (CASE
      WHEN regexp_full_match(trim(r.createdAt), '(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?') THEN try(make_timestamp(
        CAST(regexp_extract(trim(r.createdAt), '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS BIGINT),
        CAST(regexp_extract(trim(r.createdAt), '^(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS BIGINT),
        CAST(regexp_extract(trim(r.createdAt), '^(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS BIGINT),
        coalesce(TRY_CAST(regexp_extract(trim(r.createdAt), '\s(\d{1,2}):(\d{2})', 1) AS BIGINT), 0),
        coalesce(TRY_CAST(regexp_extract(trim(r.createdAt), '\s(\d{1,2}):(\d{2})', 2) AS BIGINT), 0),
        coalesce(TRY_CAST(regexp_extract(trim(r.createdAt), '\s\d{1,2}:\d{2}:(\d{2})$', 1) AS DOUBLE), 0)))
      WHEN regexp_full_match(trim(r.createdAt), '(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?') THEN try(make_timestamp(
        CAST(substr(trim(r.createdAt), 1, 4) AS BIGINT), CAST(substr(trim(r.createdAt), 6, 2) AS BIGINT), CAST(substr(trim(r.createdAt), 9, 2) AS BIGINT),
        CAST(substr(trim(r.createdAt), 12, 2) AS BIGINT), CAST(substr(trim(r.createdAt), 15, 2) AS BIGINT),
        CAST(regexp_extract(trim(r.createdAt), ':(\d{2}(\.\d{1,6})?)\d*Z?$', 1) AS DOUBLE)))
    END) IS NOT NULL
  AND regexp_full_match(trim(r.totalAmount), '-?\d+(\.\d+)?')
  AND s.store_id IS NOT NULL
  AND r.salesChannel IS NOT NULL AND trim(r.salesChannel) <> ''
