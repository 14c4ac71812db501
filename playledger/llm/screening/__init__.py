"""Per-document screening: quality rules, licence detection and toxicity scoring."""
