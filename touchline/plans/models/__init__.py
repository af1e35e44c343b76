"""Statistical models: win probability, goals, long-term trends, rating imputation and team entity resolution."""
