"""Document tokenization: compressed token files and packed training sequences."""
