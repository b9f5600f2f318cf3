-- Hours from each source's newest timestamp to 2026-05-02 00:00 UTC.
WITH c AS (
  SELECT 'accounts' AS table_name, 'created_at' AS column_name, max(created_at) AS newest FROM accounts
  UNION ALL SELECT 'integrations', 'created_at', max(created_at) FROM integrations
  UNION ALL SELECT 'segment_actions', 'loaded_at', max(loaded_at) FROM segment_actions
  UNION ALL SELECT 'email_sends', 'loaded_at', max(loaded_at) FROM email_sends
  UNION ALL SELECT 'journeys', 'created_at', max(created_at) FROM journeys
  UNION ALL SELECT 'billing_orders', 'ordered_at', max(ordered_at) FROM billing_orders),
h AS (SELECT *, (epoch(TIMESTAMPTZ '2026-05-02 00:00:00+00') - epoch(newest)) / 3600.0 AS observed FROM c)
SELECT table_name, column_name, CASE WHEN observed <= 72 THEN 'pass' ELSE 'warn' END AS status, observed, 72.0::DOUBLE AS threshold FROM h
