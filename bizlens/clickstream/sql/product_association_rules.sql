WITH RECURSIVE lines AS (
  SELECT DISTINCT w.visit_id, p.product_id FROM web_events w JOIN page_hierarchy p ON p.page_id = w.page_id
  WHERE w.event_type = 2 AND p.product_id IS NOT NULL AND w.visit_id IN (SELECT visit_id FROM web_events WHERE event_type = 3)
),
baskets AS (SELECT visit_id, list_sort(list(product_id)) AS items FROM lines GROUP BY visit_id),
total AS (SELECT count(*) AS n FROM baskets),
kinds AS (SELECT items, count(*) AS n FROM baskets GROUP BY items),
subsets AS (
  SELECT items, n, 0 AS k, []::INT[] AS chosen FROM kinds
  UNION ALL
  SELECT items, n, k + 1, CASE WHEN take THEN list_append(chosen, items[k + 1]) ELSE chosen END
  FROM subsets, (VALUES (TRUE), (FALSE)) t(take) WHERE k < len(items)
),
sets AS (SELECT chosen, sum(n)::BIGINT AS n FROM subsets WHERE k = len(items) AND len(chosen) > 0 GROUP BY chosen),
rules AS (
  SELECT chosen, sets.n, unnest(chosen) AS consequent FROM sets, total WHERE len(chosen) > 1 AND 100 * sets.n >= total.n
)
SELECT array_to_string(a.chosen, ', ') AS antecedent, r.consequent, r.n AS baskets, r.n / total.n AS support,
       r.n / a.n AS confidence, (r.n / a.n) / (c.n / total.n) AS lift
FROM (SELECT chosen, rules.n, consequent FROM rules) r
JOIN sets a ON a.chosen = list_filter(r.chosen, lambda x: x <> r.consequent)
JOIN sets c ON c.chosen = [r.consequent], total
