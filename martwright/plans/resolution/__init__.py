"""Entity resolution for locations: find duplicates, merge them and remap the foreign keys of their facts."""
