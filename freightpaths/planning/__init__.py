"""What-if analysis for changes to stations, legs, gateways, limits and truck lanes."""
