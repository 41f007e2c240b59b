-- active_customers_30d
WITH typed AS (
  SELECT
    id AS order_id,
    customer AS customer_id,
    CASE
      WHEN regexp_full_match(trim(createdAt), '(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?') THEN try(make_timestamp(
        CAST(regexp_extract(trim(createdAt), '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS BIGINT),
        CAST(regexp_extract(trim(createdAt), '^(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS BIGINT),
        CAST(regexp_extract(trim(createdAt), '^(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS BIGINT),
        coalesce(TRY_CAST(regexp_extract(trim(createdAt), '\s(\d{1,2}):(\d{2})', 1) AS BIGINT), 0),
        coalesce(TRY_CAST(regexp_extract(trim(createdAt), '\s(\d{1,2}):(\d{2})', 2) AS BIGINT), 0),
        coalesce(TRY_CAST(regexp_extract(trim(createdAt), '\s\d{1,2}:\d{2}:(\d{2})$', 1) AS DOUBLE), 0)))
      WHEN regexp_full_match(trim(createdAt), '(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?') THEN try(make_timestamp(
        CAST(substr(trim(createdAt), 1, 4) AS BIGINT), CAST(substr(trim(createdAt), 6, 2) AS BIGINT), CAST(substr(trim(createdAt), 9, 2) AS BIGINT),
        CAST(substr(trim(createdAt), 12, 2) AS BIGINT), CAST(substr(trim(createdAt), 15, 2) AS BIGINT),
        CAST(regexp_extract(trim(createdAt), ':(\d{2}(\.\d{1,6})?)\d*Z?$', 1) AS DOUBLE)))
    END AS order_date,
    salesChannel AS channel,
    CASE WHEN regexp_full_match(trim(totalAmount), '-?\d+(\.\d+)?') THEN CAST(trim(totalAmount) AS DOUBLE) END AS order_amount,
    status,
    CASE WHEN regexp_full_match(trim(updatedAt), '(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?') THEN try(make_timestamp(
        CAST(substr(trim(updatedAt), 1, 4) AS BIGINT), CAST(substr(trim(updatedAt), 6, 2) AS BIGINT), CAST(substr(trim(updatedAt), 9, 2) AS BIGINT),
        CAST(substr(trim(updatedAt), 12, 2) AS BIGINT), CAST(substr(trim(updatedAt), 15, 2) AS BIGINT),
        CAST(regexp_extract(trim(updatedAt), ':(\d{2}(\.\d{1,6})?)\d*Z?$', 1) AS DOUBLE))) END AS updated_at,
    receivedAt AS received_at,
    containerId AS store_id,
    paymentMethod AS payment_method,
    CAST(preparationTime AS DOUBLE) AS preparation_time,
    CAST(deliveryTime AS DOUBLE) AS delivery_time,
    city,
    scheduledAt AS scheduled_at
  FROM raw_orders
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, received_at DESC NULLS LAST,
                       customer_id DESC NULLS LAST, status DESC NULLS LAST, order_date DESC NULLS LAST,
                       channel DESC NULLS LAST, order_amount DESC NULLS LAST, store_id DESC NULLS LAST,
                       payment_method DESC NULLS LAST, preparation_time DESC NULLS LAST, delivery_time DESC NULLS LAST,
                       city DESC NULLS LAST, scheduled_at DESC NULLS LAST) AS _rn,
    count(*) OVER (PARTITION BY order_id) AS version_count
  FROM typed
),
cur AS (SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1),
real AS (SELECT * FROM cur WHERE customer_id IS NOT NULL)
SELECT customer_id, max(order_date) AS last_order_date FROM real
WHERE order_date >= (SELECT max(order_date) FROM real) - INTERVAL 30 DAY
GROUP BY customer_id
