SELECT 'affected_by_rent_burden' AS view_name, label, estimated_affected AS estimated_value
FROM ${affected_by_rent_burden}
UNION ALL SELECT 'deaths_by_ancestry', label, estimated_deaths FROM ${deaths_by_ancestry}
UNION ALL SELECT 'state_affected_by_rent', label, estimated_affected FROM ${state_affected_by_rent}
UNION ALL SELECT 'confirmed_by_education', label, estimated_confirmed FROM ${confirmed_by_education}
UNION ALL SELECT 'deaths_by_age', label, estimated_deaths FROM ${deaths_by_age}
