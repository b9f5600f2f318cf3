-- Churn events per plan at churn and normalised reason, with the share of the plan's events.
WITH l AS (
  SELECT user_id, coalesce(plan_at_churn, 'unknown') AS plan_at_churn,
         CASE WHEN trim(regexp_replace(lower(reason), '\s+', ' ', 'g')) IS NULL
                OR trim(regexp_replace(lower(reason), '\s+', ' ', 'g')) = '' THEN 'unspecified'
              ELSE trim(regexp_replace(lower(reason), '\s+', ' ', 'g')) END AS reason
  FROM churn_details),
c AS (SELECT plan_at_churn, reason, count(*) AS events, count(DISTINCT user_id) AS users FROM l GROUP BY 1, 2)
SELECT *, ((events * 2000 + sum(events) OVER (PARTITION BY plan_at_churn))
           // (2 * sum(events) OVER (PARTITION BY plan_at_churn))) / 10.0 AS pct_of_plan
FROM c
