"""Jobs for daily warehouse operations."""
