-- Two-proportion z-test of high-value share, users without (a) against with (b) the assistant.
WITH u AS (SELECT DISTINCT user_id, analyzer_enabled, is_high_value FROM monthly_profiles
           WHERE month = DATE '2026-04-01' AND analyzer_enabled IS NOT NULL),
g AS (SELECT count(*) FILTER (WHERE NOT analyzer_enabled AND is_high_value) AS sa, count(*) FILTER (WHERE NOT analyzer_enabled) AS na,
             count(*) FILTER (WHERE analyzer_enabled AND is_high_value) AS sb, count(*) FILTER (WHERE analyzer_enabled) AS nb FROM u),
r AS (SELECT *, sa / na AS ra, sb / nb AS rb, (sa + sb) / (na + nb) AS pp FROM g),
s AS (SELECT *, sqrt(pp * (1 - pp) * (1 / na + 1 / nb)) AS se FROM r),
z AS (SELECT *, (ra - rb) / se AS z, abs((ra - rb) / se) AS x, se > 0 AS ok FROM s),
k AS (SELECT *, 1 / (1 + 0.2316419 * x) AS k FROM z),
p AS (SELECT *, 2 * (1 - (1 - exp(-x * x / 2) / sqrt(2 * pi()) * (k * (0.319381530 + k * (-0.356563782 + k * (1.781477937 + k * (-1.821255978 + k * 1.330274429))))))) AS p FROM k)
SELECT sa AS successes_a, na AS trials_a, round(ra, 4) AS rate_a, sb AS successes_b, nb AS trials_b, round(rb, 4) AS rate_b,
       CASE WHEN ok THEN round(z, 4) END AS z_statistic, CASE WHEN ok THEN round(p, 6) END AS p_value,
       CASE WHEN ok THEN p < 0.05 END AS significant,
       CASE WHEN ok THEN round(CASE WHEN ra = 0 THEN 0 ELSE (rb - ra) / ra END, 4) END AS lift,
       CASE WHEN NOT ok OR ok IS NULL THEN 'zero standard error' END AS error
FROM p
