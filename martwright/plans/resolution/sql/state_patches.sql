-- Known misspellings of a state, with the right state and full place name.
SELECT * FROM (VALUES
    ('D.C.', 'District of Columbia', NULL),
    ('CA (From Diamond Princess)', 'California', 'Diamond Princess, Travis, California, US'),
    ('NE (From Diamond Princess)', 'Nebraska', 'Diamond Princess, Omaha, Nebraska, US'),
    ('TX (From Diamond Princess)', 'Texas', 'Diamond Princess, Lackland, Texas, US')
) patches (misspelling, patched_state, patched_key)
