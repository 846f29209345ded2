"""Preventive check-ups against the weekly plan (indicator 7)."""
