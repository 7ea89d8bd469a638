"""Jobs for the ten core warehouse tables."""
