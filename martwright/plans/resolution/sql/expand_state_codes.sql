SELECT id, l.state AS old_state, full_name AS state,
       full_name IS NOT NULL OR upper(trimmed_state) = 'US' AS accepted
FROM ${trimmed_locations} l
LEFT JOIN ${state_codes} c ON code = upper(trimmed_state)
WHERE country = 'US' AND length(trimmed_state) = 2
