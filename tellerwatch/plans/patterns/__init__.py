"""Detection of suspicious patterns not covered by the four rules."""
