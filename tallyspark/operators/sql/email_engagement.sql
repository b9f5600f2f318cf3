-- Email sends since start by tracked channel users, with delivery, open and bounce rates.
WITH pop AS (SELECT DISTINCT user_id, lower(name) AS channel FROM integrations
             WHERE type = 'oauth2' AND lower(name) IN ('orbit', 'lumen')),
e AS (SELECT * FROM email_sends WHERE send_date >= DATE '2025-12-01'),
x AS (
  SELECT pop.channel, count(DISTINCT e.user_id) AS senders, count(*) AS sends,
         coalesce(sum(e.sends.sent), 0) AS sent, coalesce(sum(e.sends.delivered), 0) AS delivered,
         coalesce(sum(e.sends.opened), 0) AS opened, coalesce(sum(e.sends.bounced), 0) AS bounced
  FROM pop JOIN e ON e.user_id = pop.user_id GROUP BY 1)
SELECT *,
       CASE WHEN sent > 0 THEN ((delivered * 2000 + sent) // (2 * sent)) / 10.0 END AS delivery_rate,
       CASE WHEN delivered > 0 THEN ((opened * 2000 + delivered) // (2 * delivered)) / 10.0 END AS open_rate,
       CASE WHEN sent > 0 THEN ((bounced * 2000 + sent) // (2 * sent)) / 10.0 END AS bounce_rate
FROM x
