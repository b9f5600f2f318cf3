-- Signups since start per acquisition channel, converters and mean days over signup x order pairs.
WITH s AS (
  SELECT * FROM integrations
  WHERE type = 'oauth2' AND user_created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
    AND lower(name) IN ('orbit', 'lumen', 'shopfront', 'cartwheel', 'tillpoint', 'beatbox', 'craftmarket')),
o AS (SELECT * FROM billing_orders WHERE new_conversion),
x AS (
  SELECT s.name AS channel, count(DISTINCT s.user_id) AS total_signups,
         count(DISTINCT o.user_id) AS paid_conversions,
         avg(o.days_from_signup_to_order) AS avg_days
  FROM s LEFT JOIN o ON o.user_id = s.user_id
  GROUP BY 1)
SELECT channel, total_signups, paid_conversions,
       ((paid_conversions * 20000 + total_signups) // (2 * total_signups)) / 100.0 AS conversion_rate,
       round(avg_days, 1) AS avg_days_to_convert
FROM x
