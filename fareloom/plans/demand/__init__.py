"""Demand and fleet usage jobs."""
