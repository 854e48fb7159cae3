WITH d AS (
  SELECT delivery_id, sent_at, received_at, sub_id, corp_ent_cd FROM enrollment_deliveries
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY sent_at, change_kind, sub_id, corp_ent_cd, received_at) = 1
),
pairs AS (
  SELECT a.delivery_id, a.sub_id, a.corp_ent_cd, a.sent_at, a.received_at, b.delivery_id AS newer_id, b.sent_at AS newer_sent
  FROM d a JOIN d b ON a.sub_id = b.sub_id AND a.corp_ent_cd = b.corp_ent_cd
   AND b.sent_at > a.sent_at AND b.received_at < a.received_at
)
SELECT delivery_id, sub_id, corp_ent_cd, sent_at, received_at,
  arg_max(newer_id, (newer_sent, newer_id)) AS newer_delivery_id,
  CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM pairs GROUP BY delivery_id, sub_id, corp_ent_cd, sent_at, received_at
