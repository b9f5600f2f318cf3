-- Per plan: accuracy, precision, recall, F1 and ROC AUC of predicting conversion from any action since start.
WITH seg AS (SELECT user_id, sum(all_action_count) AS s FROM segment_actions WHERE action_date >= DATE '2025-12-01' GROUP BY 1),
conv AS (SELECT DISTINCT user_id FROM billing_orders WHERE new_conversion AND ordered_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
f AS (
  SELECT a.primary_plan_type AS plan, coalesce(seg.s, 0) AS score,
         CASE WHEN conv.user_id IS NOT NULL THEN 1 ELSE 0 END AS y,
         CASE WHEN coalesce(seg.s, 0) > 0 THEN 1 ELSE 0 END AS yhat
  FROM (SELECT DISTINCT user_id, primary_plan_type FROM accounts) a
  LEFT JOIN seg ON seg.user_id = a.user_id LEFT JOIN conv ON conv.user_id = a.user_id),
m AS (
  SELECT plan, count(*) AS n, count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn, count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn
  FROM f GROUP BY 1),
pos AS (SELECT plan, score, count(*) AS c FROM f WHERE y = 1 GROUP BY 1, 2),
neg AS (SELECT plan, score, count(*) AS c FROM f WHERE y = 0 GROUP BY 1, 2),
pairs AS (
  SELECT pos.plan, sum(pos.c * neg.c * CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0 END) AS w
  FROM pos JOIN neg ON pos.plan IS NOT DISTINCT FROM neg.plan GROUP BY 1),
totals AS (SELECT plan, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS q FROM f GROUP BY 1),
r AS (
  SELECT m.plan, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM m)
SELECT r.plan, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       CASE WHEN t.p > 0 AND t.q > 0 THEN pairs.w / (t.p * t.q) END AS auc_roc
FROM r JOIN totals t ON t.plan IS NOT DISTINCT FROM r.plan LEFT JOIN pairs ON pairs.plan IS NOT DISTINCT FROM r.plan
