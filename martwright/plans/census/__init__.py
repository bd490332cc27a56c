"""Transform census profiles from indented outlines with formatted numbers into typed, classified tables."""
