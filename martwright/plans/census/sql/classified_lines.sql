-- The lines that no rule deleted, once for each prune rule that matches them, or with a null pruned_by.
WITH finished AS (
    SELECT * REPLACE (nullif("percent", estimate) AS "percent")
    FROM ${rule_steps}
    QUALIFY step = max(step) OVER (PARTITION BY area, profile, line_no)
)
SELECT s.*, r.rule_no AS pruned_by
FROM finished s
LEFT JOIN profile_rules r
       ON r.profile = s.profile AND action = 'prune'
      AND (if_label IS NULL OR if_label = s.label)
      AND (if_subcategory IS NULL OR if_subcategory = s.subcategory)
      AND (if_estimate IS NULL OR if_estimate = s.estimate)
      AND (if_error_margin IS NULL OR if_error_margin = s.error_margin)
      AND (if_percent IS NULL OR if_percent = s."percent")
      AND (estimate_not IS NULL OR estimate_not <> s.estimate)
      AND (NOT percent_missing OR s."percent" IS NULL)
WHERE NOT deleted
