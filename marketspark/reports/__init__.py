"""Business reports built from the input tables and feature tables."""
