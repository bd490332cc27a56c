"""App store data, modeled as relational tables and as nested documents."""
