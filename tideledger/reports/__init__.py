"""Business reports on top of the warehouse layers."""
