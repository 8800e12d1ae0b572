"""Jobs that apply the four rules to the transaction archive."""
