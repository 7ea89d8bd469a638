"""Queries on driver pay, working hours and compliance."""
