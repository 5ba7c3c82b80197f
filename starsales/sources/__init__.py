"""Reading and writing the star, the delivered exports and the summary."""
