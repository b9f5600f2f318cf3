-- Weekly-active gain of each product count over the lowest count present.
WITH shares AS (SELECT product_count, users, coalesce(wau_pct, 0) AS wau_pct FROM {product_stacking})
SELECT *, round(wau_pct - (SELECT arg_min(wau_pct, product_count) FROM shares), 1) AS incremental_wau FROM shares
