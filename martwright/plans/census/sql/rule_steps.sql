-- Each line's state after each rule that took effect on it. Step 0 is the line as scrubbed.
WITH RECURSIVE steps AS (
    SELECT *, 0 AS step, NULL::BIGINT AS rule_no, NULL::VARCHAR AS category, NULL::VARCHAR AS subcategory,
           NULL::VARCHAR AS subcategory2, false AS deleted
    FROM ${scrub_profile_numbers}
    UNION ALL
    SELECT s.* REPLACE (
               s.step + 1 AS step,
               r.rule_no AS rule_no,
               CASE WHEN action = 'category' THEN new_value ELSE s.category END AS category,
               CASE WHEN action = 'subcategory' THEN new_value ELSE s.subcategory END AS subcategory,
               CASE WHEN action = 'subcategory2' THEN new_value ELSE s.subcategory2 END AS subcategory2,
               action = 'delete' AS deleted
           )
    FROM steps s JOIN profile_rules r ON r.profile = s.profile
    WHERE NOT s.deleted AND (s.rule_no IS NULL OR r.rule_no > s.rule_no)
      AND action IN ('category', 'subcategory', 'subcategory2', 'delete')
      AND (if_label IS NULL OR if_label = s.label)
      AND (if_subcategory IS NULL OR if_subcategory = s.subcategory)
      AND (if_estimate IS NULL OR if_estimate = s.estimate)
      AND (if_error_margin IS NULL OR if_error_margin = s.error_margin)
      AND (if_percent IS NULL OR if_percent = s."percent")
      AND (estimate_not IS NULL OR estimate_not <> s.estimate)
      AND (NOT percent_missing OR s."percent" IS NULL)
    QUALIFY row_number() OVER (PARTITION BY s.area, s.profile, s.line_no ORDER BY r.rule_no) = 1
)
SELECT * FROM steps
