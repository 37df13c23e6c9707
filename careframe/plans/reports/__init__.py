"""Management reports on clinical events: subtotals, office comparisons and trends."""
