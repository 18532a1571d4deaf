"""Curate raw text into typed tables with one row per state and period, and track their history."""
