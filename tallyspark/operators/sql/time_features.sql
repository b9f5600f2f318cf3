-- Calendar and cyclical hour features of each connection time (UTC).
SELECT integration_id, created_at,
       hour(created_at AT TIME ZONE 'UTC')::INTEGER AS created_hour,
       ((isodow(created_at AT TIME ZONE 'UTC') - 1))::INTEGER AS created_dayofweek,
       month(created_at AT TIME ZONE 'UTC')::INTEGER AS created_month,
       (CASE WHEN isodow(created_at AT TIME ZONE 'UTC') >= 6 THEN 1 ELSE 0 END)::INTEGER AS created_is_weekend,
       sin(2 * pi() * hour(created_at AT TIME ZONE 'UTC') / 24) AS created_hour_sin,
       cos(2 * pi() * hour(created_at AT TIME ZONE 'UTC') / 24) AS created_hour_cos
FROM integrations
