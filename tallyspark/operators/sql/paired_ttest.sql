-- Paired t-test of sent against delivered messages per campaign send.
WITH d AS (SELECT CAST(sends.sent - sends.delivered AS DOUBLE) AS v FROM email_sends
           WHERE sends.sent IS NOT NULL AND sends.delivered IS NOT NULL),
g AS (SELECT count(*) AS n, avg(v) AS m, stddev_samp(v) AS s FROM d),
t AS (SELECT *, m / (s / sqrt(n)) AS t, n - 1 AS dof, n >= 2 AND s > 0 AS ok FROM g),
z AS (SELECT *, CASE WHEN dof > 30 THEN abs(t) ELSE abs(t) * (1 - 1 / (4 * dof)) END AS x FROM t),
k AS (SELECT *, 1 / (1 + 0.2316419 * x) AS k FROM z),
p AS (SELECT *, 2 * (1 - (1 - exp(-x * x / 2) / sqrt(2 * pi()) * (k * (0.319381530 + k * (-0.356563782 + k * (1.781477937 + k * (-1.821255978 + k * 1.330274429))))))) AS p FROM k)
SELECT n AS n_pairs, CASE WHEN ok THEN round(m, 4) END AS mean_difference, CASE WHEN ok THEN round(s, 4) END AS std_difference,
       CASE WHEN ok THEN round(t, 4) END AS t_statistic, CASE WHEN ok THEN dof::BIGINT END AS df,
       CASE WHEN ok THEN round(p, 6) END AS p_value, CASE WHEN ok THEN p < 0.05 END AS significant,
       CASE WHEN ok THEN round(m / s, 4) END AS cohens_d, CASE WHEN NOT ok OR ok IS NULL THEN 'insufficient data' END AS error
FROM p
