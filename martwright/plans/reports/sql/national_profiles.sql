-- The nation's rows of the profile mart.
WITH national_lines AS (SELECT * FROM census_profiles WHERE area = 'US')
SELECT * FROM (WITH census_profiles AS (SELECT * FROM national_lines) SELECT * FROM ${build_profile_mart})
