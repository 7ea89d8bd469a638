"""Fare and payment jobs."""
