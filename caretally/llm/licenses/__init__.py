"""Detect each file's license from its own notice or from the license file in its nearest ancestor folder."""
