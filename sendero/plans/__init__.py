"""Domain jobs: each module turns raw tables into one family of curated tables."""
