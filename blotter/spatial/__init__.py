"""Spatial clustering of incidents. Coordinates are planar, in feet; incidents without a valid location are excluded."""
