"""Reports on items, users and traffic."""
