"""Analytics on the stored data: match results, league tables, team form and ratings."""
