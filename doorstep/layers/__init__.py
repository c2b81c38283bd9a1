"""DataFrame transformations that build the bronze, silver and gold tables."""
