"""Models trained on the account tables for data quality issues that fixed rules cannot resolve."""
