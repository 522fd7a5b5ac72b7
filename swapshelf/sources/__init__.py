"""Reading exports and feeds, and publishing changed tables."""
