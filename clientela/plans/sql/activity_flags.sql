-- activity_flags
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
real AS (SELECT * FROM cur WHERE customer_id IS NOT NULL),
cust_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(trim(updatedAt), '(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?Z?') THEN try(make_timestamp(
        CAST(substr(trim(updatedAt), 1, 4) AS BIGINT), CAST(substr(trim(updatedAt), 6, 2) AS BIGINT), CAST(substr(trim(updatedAt), 9, 2) AS BIGINT),
        CAST(substr(trim(updatedAt), 12, 2) AS BIGINT), CAST(substr(trim(updatedAt), 15, 2) AS BIGINT),
        CAST(regexp_extract(trim(updatedAt), ':(\d{2}(\.\d{1,6})?)\d*Z?$', 1) AS DOUBLE))) END DESC NULLS LAST) AS _rn
  FROM customer_records
),
customers AS (
  SELECT id AS customer_id, name, taxId AS taxid, gender, externalCode AS externalcode, phone, email,
         dateOfBirth AS dateofbirth, status, enrichedBy AS enrichedby, enrichedAt AS enrichedat, createdAt AS createdat,
         updatedAt AS updatedat, createdBy AS createdby, updatedBy AS updatedby
  FROM cust_ranked WHERE _rn = 1
),
sheet AS (SELECT id AS customer_id, neighborhood, channel, favorite_item, loyalty_points, opt_in, notes FROM customer_sheet),
metrics AS (
  SELECT customer_id, count(order_id) AS total_orders, coalesce(sum(order_amount), 0.0) AS total_spent,
         avg(order_amount) AS avg_order_value, max(order_date) AS last_order_date
  FROM real GROUP BY customer_id
),
active AS (
  SELECT DISTINCT customer_id FROM real
  WHERE order_date >= (SELECT max(order_date) FROM real) - INTERVAL 30 DAY
),
training AS (
  SELECT c.*, s.neighborhood, s.channel, s.favorite_item, s.loyalty_points, s.opt_in, s.notes,
         m.total_orders, m.total_spent, m.avg_order_value, m.last_order_date,
         CAST(CASE WHEN a.customer_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM customers c
  LEFT JOIN sheet s ON s.customer_id = c.customer_id
  LEFT JOIN metrics m ON m.customer_id = c.customer_id
  LEFT JOIN active a ON a.customer_id = c.customer_id
),
base AS (
  SELECT *,
    coalesce(datesub('day', last_order_date, (SELECT max(last_order_date) FROM training)), 9999) AS recency_days,
    coalesce(total_orders, 0) AS frequency,
    coalesce(avg_order_value, 0.0) AS monetary_value,
    md5(concat_ws('|', customer_id, coalesce(neighborhood, ''), coalesce(channel, ''), coalesce(favorite_item, ''),
                  coalesce(CAST(loyalty_points AS VARCHAR), ''), coalesce(CAST(opt_in AS VARCHAR), ''), coalesce(notes, ''))) AS _tie
  FROM training
),
edges AS (
  SELECT list_distinct(list_transform(quantile_cont(CAST(recency_days AS DOUBLE), [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), lambda e: round(e, 9))) AS e
  FROM base
),
pos AS (
  SELECT b.*,
    row_number() OVER (ORDER BY frequency, customer_id, _tie) AS _fpos,
    row_number() OVER (ORDER BY monetary_value, customer_id, _tie) AS _mpos,
    count(*) OVER () AS _n,
    (SELECT e FROM edges) AS _edges
  FROM base b
),
scores AS (
  SELECT *,
    CAST(len(list_filter(_edges[2:len(_edges) - 1], lambda x: x < recency_days)) AS INTEGER) AS recency_score,
    CAST((SELECT count(*) FROM range(1, 5) k(k) WHERE 1 + k * (_n - 1) / 5.0 < _fpos) AS INTEGER) AS frequency_score,
    CAST((SELECT count(*) FROM range(1, 5) k(k) WHERE 1 + k * (_n - 1) / 5.0 < _mpos) AS INTEGER) AS monetary_score
  FROM pos
),
rfm AS (
  SELECT *, CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_score FROM scores
),
seg AS (
  SELECT *, CASE WHEN rfm_score BETWEEN 0 AND 4 THEN 'churned' WHEN rfm_score BETWEEN 5 AND 7 THEN 'neutral'
                 WHEN rfm_score BETWEEN 8 AND 10 THEN 'loyal' WHEN rfm_score BETWEEN 11 AND 12 THEN 'vip' END AS loyalty_segment
  FROM rfm
)
SELECT customer_id, recency_days, CAST(recency_days <= 30 AS INTEGER) AS is_active, CAST(recency_days > 90 AS INTEGER) AS is_inactive FROM base
