"""Reports that apportion case totals by census percentages."""
