"""Teleconsultation reports: participating doctors (indicator 19) and check-up closures (indicator 24)."""
