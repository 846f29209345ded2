"""Monthly visits to palliative patients (indicator 187)."""
