"""Count tokens, pack them into training sequences and store them for random access."""
