"""Reports on upsets, competitiveness and scoring, and the dashboard built from them."""
