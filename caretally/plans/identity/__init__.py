"""Entity resolution for patient and doctor names across source systems."""
