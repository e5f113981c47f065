"""Model explainability: what drives a record's score and what would change it."""
