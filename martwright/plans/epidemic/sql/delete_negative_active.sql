SELECT * FROM cases WHERE active IS NULL OR active >= 0
