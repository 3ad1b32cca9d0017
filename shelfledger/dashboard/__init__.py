"""Dashboard queries over the gold tables: leaderboards, KPIs and slicers."""
