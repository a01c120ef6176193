"""Column expressions for text cleaning, route labels, connection rules and geodesic distances."""
