-- Chi-square independence of current plan (NULL is free) and industry (NULL is unknown) over the full grid.
WITH u AS (SELECT DISTINCT user_id, coalesce(monthly_plan, 'free') AS r, coalesce(industry, 'unknown') AS c
           FROM monthly_profiles WHERE month = DATE '2026-04-01'),
rows_ AS (SELECT r, count(*) AS rn FROM u GROUP BY 1),
cols_ AS (SELECT c, count(*) AS cn FROM u GROUP BY 1),
cells AS (SELECT r, c, count(*) AS o FROM u GROUP BY 1, 2),
grid AS (SELECT rows_.r, cols_.c, rn, cn, coalesce(cells.o, 0) AS o
         FROM rows_ CROSS JOIN cols_ LEFT JOIN cells ON cells.r = rows_.r AND cells.c = cols_.c),
n AS (SELECT count(*) AS n FROM u),
x AS (SELECT sum((o - rn * cn / n) ^ 2 / (rn * cn / n)) AS chi2, (SELECT count(*) FROM rows_) AS nr,
             (SELECT count(*) FROM cols_) AS nc, any_value(n) AS n FROM grid, n),
d AS (SELECT *, (nr - 1) * (nc - 1) AS dof FROM x),
w AS (SELECT *, CASE WHEN dof > 0 THEN (pow(chi2 / dof, 1.0 / 3) - (1 - 2.0 / (9 * dof))) / sqrt(2.0 / (9 * dof)) END AS zz FROM d),
k AS (SELECT *, abs(zz) AS x, 1 / (1 + 0.2316419 * abs(zz)) AS k FROM w),
p AS (SELECT *, CASE WHEN dof = 0 THEN 1.0
                     ELSE greatest(0, 1 - CASE WHEN zz >= 0 THEN (1 - exp(-x * x / 2) / sqrt(2 * pi()) * (k * (0.319381530 + k * (-0.356563782 + k * (1.781477937 + k * (-1.821255978 + k * 1.330274429)))))) ELSE 1 - (1 - exp(-x * x / 2) / sqrt(2 * pi()) * (k * (0.319381530 + k * (-0.356563782 + k * (1.781477937 + k * (-1.821255978 + k * 1.330274429)))))) END) END AS p FROM k)
SELECT round(chi2, 4) AS chi2_statistic, dof::BIGINT AS df, round(p, 6) AS p_value, p < 0.05 AS significant,
       round(CASE WHEN n * (least(nr, nc) - 1) > 0 THEN sqrt(chi2 / (n * (least(nr, nc) - 1))) ELSE 0 END, 4) AS cramers_v,
       n::BIGINT AS n
FROM p
