"""Jobs that track the sickness certificates required for visits (indicator 55)."""
