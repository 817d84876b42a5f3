"""Composable DataFrame operators. Every weekly operator carries ``period`` through its joins and aggregates,
so all weeks are computed in one plan."""
