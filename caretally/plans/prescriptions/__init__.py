"""Reconciliation of subsidised prescriptions with prescription-room bookings (indicator 22)."""
