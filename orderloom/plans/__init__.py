"""End-to-end pipeline entry points for each domain."""
