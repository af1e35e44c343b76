"""Team records, recent form and strength estimates derived from the match graph."""
