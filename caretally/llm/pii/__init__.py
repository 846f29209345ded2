"""PII detection and redaction: generators find candidate spans, and gradient-boosted trees classify them."""
