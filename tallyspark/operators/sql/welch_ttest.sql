-- Per plan, Welch t-test of order amount between new-conversion and other orders
-- (p from the five-term normal polynomial, with the small-sample t correction).
WITH u AS (SELECT plan, new_conversion AS a, amount FROM billing_orders WHERE amount IS NOT NULL AND new_conversion IS NOT NULL),
g AS (
  SELECT plan, count(*) FILTER (WHERE a) AS n_a, avg(amount) FILTER (WHERE a) AS ma, var_samp(amount) FILTER (WHERE a) AS va,
         count(*) FILTER (WHERE NOT a) AS n_b, avg(amount) FILTER (WHERE NOT a) AS mb, var_samp(amount) FILTER (WHERE NOT a) AS vb
  FROM u GROUP BY plan),
s AS (SELECT *, va / n_a + vb / n_b AS s2 FROM g),
t AS (SELECT *, sqrt(s2) AS se, (ma - mb) / sqrt(s2) AS t,
             s2 * s2 / ((va / n_a) ^ 2 / (n_a - 1) + (vb / n_b) ^ 2 / (n_b - 1)) AS dof,
             n_a >= 2 AND n_b >= 2 AND s2 > 0 AS ok FROM s),
z AS (SELECT *, CASE WHEN dof > 30 THEN abs(t) ELSE abs(t) * (1 - 1 / (4 * dof)) END AS x FROM t),
k AS (SELECT *, 1 / (1 + 0.2316419 * x) AS k FROM z),
p AS (SELECT *, 2 * (1 - (1 - exp(-x * x / 2) / sqrt(2 * pi()) * (k * (0.319381530 + k * (-0.356563782 + k * (1.781477937 + k * (-1.821255978 + k * 1.330274429))))))) AS p,
             CASE WHEN sqrt((va + vb) / 2) = 0 THEN 0 ELSE (ma - mb) / sqrt((va + vb) / 2) END AS d FROM k)
SELECT plan, n_a,
       CASE WHEN ok THEN round(ma, 4) END AS mean_a, CASE WHEN ok THEN round(sqrt(va), 4) END AS std_a,
       n_b,
       CASE WHEN ok THEN round(mb, 4) END AS mean_b, CASE WHEN ok THEN round(sqrt(vb), 4) END AS std_b,
       CASE WHEN ok THEN round(t, 4) END AS t_statistic, CASE WHEN ok THEN round(dof, 2) END AS df,
       CASE WHEN ok THEN round(p, 6) END AS p_value, CASE WHEN ok THEN p < 0.05 END AS significant,
       CASE WHEN ok THEN round(d, 4) END AS cohens_d,
       CASE WHEN ok THEN CASE WHEN abs(d) >= 0.8 THEN 'large' WHEN abs(d) >= 0.5 THEN 'medium'
                              WHEN abs(d) >= 0.2 THEN 'small' ELSE 'negligible' END END AS effect_size,
       CASE WHEN ok THEN round(ma - mb - 1.96 * se, 4) END AS ci_low, CASE WHEN ok THEN round(ma - mb + 1.96 * se, 4) END AS ci_high,
       CASE WHEN NOT ok OR ok IS NULL THEN 'insufficient data' END AS error
FROM p
