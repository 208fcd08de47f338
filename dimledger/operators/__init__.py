"""DataFrame transformations for staging data and history tables. None of them modifies a table."""
