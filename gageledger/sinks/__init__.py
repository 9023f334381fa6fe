"""Writers for destinations outside the store: JSON Lines and relational databases."""
