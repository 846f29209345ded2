"""Jobs that process the prescription rooms' booking log."""
