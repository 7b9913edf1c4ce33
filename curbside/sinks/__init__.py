"""Writers: bronze landing, silver and staging tables, relational databases."""
