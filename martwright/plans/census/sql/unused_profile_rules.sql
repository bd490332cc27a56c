SELECT *
FROM profile_rules r
ANTI JOIN ${rule_steps} steps USING (rule_no)
ANTI JOIN ${classified_lines} lines ON pruned_by = r.rule_no
