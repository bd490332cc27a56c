WITH RECURSIVE lines AS (
    SELECT area, profile, line_no,
           regexp_replace(label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS label,
           length(regexp_extract(label, '^[\s\v\x85\pZ]*'))::INTEGER AS indent
    FROM census_profiles
    WHERE regexp_matches(label, '[^\s\v\x85\pZ]')
), linked AS (
    SELECT *, (
        SELECT max(p.line_no) FROM lines p
        WHERE p.area = l.area AND p.profile = l.profile AND p.line_no < l.line_no AND p.indent < l.indent
    ) AS parent_line_no
    FROM lines l
), tree AS (
    SELECT *, 0 AS depth, label AS path FROM linked WHERE parent_line_no IS NULL
    UNION ALL
    SELECT l.*, t.depth + 1, t.path || ' > ' || l.label
    FROM tree t JOIN linked l ON l.area = t.area AND l.profile = t.profile AND l.parent_line_no = t.line_no
)
SELECT * FROM tree
