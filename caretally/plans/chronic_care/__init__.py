"""Chronic-care cards and the ambulance calls of their patients (indicator 53)."""
