"""Load raw results and ratings into the four warehouse tables."""
