"""Column expressions for UTC time arithmetic, geodesic distance, grid cells and journey keys."""
