"""Graph analysis of accounts linked by shared customers."""
