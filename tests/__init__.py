"""Library tests. All names, products and amounts are synthetic."""
