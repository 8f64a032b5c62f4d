"""Spatial network analysis: stops and stations, slow zones, route connectivity and route paths."""
