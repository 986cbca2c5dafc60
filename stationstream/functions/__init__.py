"""Column functions: time rendering, JSON tests, number text and flattening."""
